-- The missing values of every customer column, and the overall verdict.
WITH without_nan AS (
    SELECT * REPLACE (
        if(isnan(balance), NULL, balance) AS balance, if(isnan(salary), NULL, salary) AS salary
    )
    FROM bank_customers
),
counts AS (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM without_nan)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE present_count
)
SELECT column_name, row_count, row_count - present_count AS missing_count,
       coalesce(missing_count / nullif(row_count, 0), 0) AS missing_share,
       missing_count = 0 AS passed,
       if(bool_and(row_count = present_count) OVER (), 'quality_passed', 'quality_failed')
           AS suite_result
FROM counts
