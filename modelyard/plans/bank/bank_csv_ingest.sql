-- The typed records of all CSV lines that fit the customer schema.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
        lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
    ) AS contents
    FROM bank_export
    WHERE line_text <> '' AND regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+')
),
records AS (
    SELECT line_id, list_transform(
        contents, lambda c: if(c IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, c)
    ) AS f
    FROM split
    WHERE line_no <> 1 AND len(contents) = 17
),
golden AS (
    SELECT f[1]::BIGINT AS row_no, f[2]::BIGINT AS customer_id, f[3] AS surname,
           f[4]::BIGINT AS credit_score, f[5] AS geography, f[6] AS gender, f[7]::BIGINT AS age,
           f[8]::BIGINT AS tenure, f[9]::DOUBLE AS balance, f[10]::BIGINT AS products,
           f[11]::BIGINT AS has_card, f[12]::BIGINT AS is_active, f[13]::DOUBLE AS salary,
           f[14] AS card_tier, f[15] AS branch, f[16] AS joined_on, f[17]::BIGINT AS exited, line_id
    FROM records
    WHERE len(list_filter(
              list_select(f, [1, 2, 4, 7, 8, 10, 11, 12, 17]),
              lambda t: t IS NOT NULL
                  AND (NOT regexp_full_match(t, '[+-]?[0-9]+') OR try_cast(t AS BIGINT) IS NULL)
          )) = 0
      AND len(list_filter(
              list_select(f, [9, 13]),
              lambda t:
                  NOT regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          )) = 0
)
SELECT * EXCLUDE (line_id) FROM golden
