-- The answer to every request, from the linear model that it addresses.
WITH addresses AS (
    SELECT model_uri, count(DISTINCT request_id) AS requests,
           split_part(model_uri, '/', 2) AS owner, split_part(model_uri, '/', 3) AS selector,
           CASE WHEN regexp_full_match(model_uri, 'models:/[^/]+/[0-9]+') THEN 'version'
                WHEN regexp_full_match(model_uri, 'models:/[^/]+/[^/]+') THEN 'stage'
                WHEN regexp_full_match(model_uri, 'runs:/[^/]+/[^/]+') THEN 'run'
                ELSE 'invalid' END AS kind
    FROM scoring_requests
    WHERE model_uri IS NOT NULL
    GROUP BY model_uri
),
targets AS (
    SELECT model_uri, kind, v.model_version IS NOT NULL OR r.run_id IS NOT NULL AS resolved,
           v.model_version, coalesce(v.run_id, r.run_id) AS run_id, requests
    FROM addresses
    LEFT JOIN model_versions v ON v.model_name = owner AND (
        kind = 'version' AND v.model_version = try_cast(selector AS BIGINT)
        OR kind = 'stage' AND v.stage = selector
    )
    LEFT JOIN training_runs r ON kind = 'run' AND r.run_id = owner AND r.model_path = selector
    QUALIFY row_number() OVER (PARTITION BY model_uri ORDER BY v.model_version DESC) = 1
),
bodies AS MATERIALIZED (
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
),
calls AS (
    SELECT request_id, intercept, weights
    FROM (SELECT DISTINCT request_id, model_uri FROM scoring_requests)
    LEFT JOIN targets USING (model_uri)
    LEFT JOIN training_runs USING (run_id)
),
terms AS (
    SELECT request_id, unnest(map_keys(weights)) AS feature, unnest(map_values(weights)) AS weight
    FROM calls
),
sums AS (
    SELECT request_id, row_pos, count(weight * number) AS term_count,
           coalesce(sum(weight * number), 0) AS total
    FROM cells
    LEFT JOIN terms USING (request_id, feature)
    GROUP BY ALL
),
judged AS (
    SELECT request_id,
           CASE WHEN bool_or(intercept IS NULL OR weights IS NULL) THEN 'unknown_model'
                WHEN count(row_pos) = 0 THEN 'bad_body'
                WHEN bool_or(term_count < cardinality(weights)) THEN 'bad_feature'
                ELSE 'ok' END AS status,
           string_agg(if(intercept + total > 0, '1', '0'), ',' ORDER BY row_pos) AS classes
    FROM calls
    LEFT JOIN sums USING (request_id)
    GROUP BY request_id
)
SELECT request_id, status,
       if(status = 'ok', '{"predictions":[' || classes || ']}', NULL) AS response
FROM judged
