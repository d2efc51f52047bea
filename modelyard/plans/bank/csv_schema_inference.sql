-- The narrowest type that holds every field, per file and column.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
        lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
    ) AS contents
    FROM bank_export
    WHERE line_text <> '' AND regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+')
),
cells AS (
    SELECT file_name, line_no, len(contents) AS width,
           generate_subscripts(contents, 1)::INTEGER AS column_no, unnest(contents) AS content
    FROM split
),
judged AS (
    SELECT *, content IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') AS is_missing,
           regexp_full_match(content, ' *[+-]?[0-9]+ *')
               AND try_cast(content AS BIGINT) IS NOT NULL AS is_integer,
           regexp_full_match(content, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AS is_decimal
    FROM cells
    WHERE line_no <> 1
)
SELECT h.file_name, h.column_no, h.content AS column_name,
       CASE WHEN bool_and(j.is_integer) THEN 'bigint'
            WHEN bool_and(j.is_missing OR j.is_decimal) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(j.content) AS records, count(*) FILTER (j.is_missing) AS missing_values
FROM cells h
LEFT JOIN judged j USING (file_name, width, column_no)
WHERE h.line_no = 1
GROUP BY ALL
