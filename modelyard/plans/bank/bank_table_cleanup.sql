-- One complete, typed row per customer, without extreme salaries or balances.
WITH filled AS (
    SELECT * REPLACE (
        coalesce(if(isnan(balance), NULL, balance), 0) AS balance,
        coalesce(if(isnan(salary), NULL, salary), avg(if(isnan(salary), NULL, salary)) OVER ())
            AS salary
    )
    FROM bank_customers
),
first_rows AS (
    SELECT *
    FROM filled
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY customer_id)
),
usual_salaries AS (
    SELECT *
    FROM first_rows
    QUALIFY abs(salary - avg(salary) OVER ()) < 3 * stddev_samp(salary) OVER ()
),
quartiles AS (
    SELECT quantile_cont(balance, 0.25) AS q1, quantile_cont(balance, 0.75) AS q3
    FROM usual_salaries
),
stripped AS (
    SELECT customer_id, row_no, balance, salary,
           regexp_replace(surname, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS surname,
           regexp_replace(branch, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS branch,
           regexp_replace(joined_on, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS joined_on
    FROM usual_salaries
    WHERE balance BETWEEN (SELECT q1 - 1.5 * (q3 - q1) FROM quartiles)
                      AND (SELECT q3 + 1.5 * (q3 - q1) FROM quartiles)
)
SELECT customer_id AS id, row_no,
       array_to_string(list_transform(
           regexp_extract_all(surname, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
           lambda r: if(regexp_matches(r, '[\p{Lu}\p{Ll}\p{Lt}]'), upper(r[1]) || lower(r[2:]), r)
       ), '') AS surname,
       balance, salary,
       if(regexp_full_match(branch, '[+-]?[0-9]+'), try_cast(branch AS BIGINT), NULL) AS branch,
       if(regexp_full_match(joined_on, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'),
          try_cast(joined_on AS TIMESTAMP), NULL) AS joined_on
FROM stripped
