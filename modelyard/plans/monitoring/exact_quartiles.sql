-- Quartiles and outlier fences of the log's continuous columns.
WITH names AS (
    SELECT unnest(['age', 'tenure', 'monthly_charges', 'total_charges', 'score']) AS column_name
),
cells AS (
    UNPIVOT (SELECT DISTINCT * FROM prediction_log)
    ON age, tenure, monthly_charges, total_charges, score INTO NAME column_name VALUE x
)
SELECT n.column_name, count(x) AS value_count, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM names n
LEFT JOIN cells c ON c.column_name = n.column_name AND NOT isnan(x)
GROUP BY n.column_name
