-- The numbers in every record of the usable request bodies.
WITH bodies AS MATERIALIZED (
    SELECT DISTINCT request_id, if(json_valid(body), body, NULL)::JSON AS body FROM scoring_requests
),
members AS MATERIALIZED (
    SELECT request_id, json_type(body) AS shape, m.key, m.value, m.type
    FROM bodies, json_each(body) m
    WINDOW request AS (PARTITION BY request_id)
    QUALIFY shape = 'ARRAY' AND bool_and(m.type = 'OBJECT') OVER request
         OR shape = 'OBJECT' AND bool_and(m.type = 'ARRAY') OVER request
            AND count(DISTINCT json_array_length(m.value)) OVER request = 1
),
cells AS (
    SELECT request_id, if(shape = 'ARRAY', m.key, c.key)::INTEGER AS row_pos,
           if(shape = 'ARRAY', c.key, m.key) AS feature, c.type,
           if(c.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), c.value, NULL)::DOUBLE AS number
    FROM members m
    LEFT JOIN json_each(m.value) c ON true
    WHERE shape = 'ARRAY' OR c.key IS NOT NULL
)
SELECT request_id, row_pos,
       max(number) FILTER (feature = 'age') AS age,
       max(number) FILTER (feature = 'tenure') AS tenure,
       max(number) FILTER (feature = 'monthly_charges') AS monthly_charges,
       max(number) FILTER (feature = 'total_charges') AS total_charges,
       max(number) FILTER (feature = 'contract_type') AS contract_type,
       max(number) FILTER (feature = 'payment_method') AS payment_method,
       max(number) FILTER (feature = 'tech_support') AS tech_support,
       max(number) FILTER (feature = 'online_backup') AS online_backup
FROM cells
GROUP BY ALL
