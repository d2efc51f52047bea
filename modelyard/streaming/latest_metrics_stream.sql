-- The row that counts for each run and metric.
WITH latest AS (
    SELECT *
    FROM run_metrics
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_key ORDER BY step DESC, logged_at DESC, metric_value DESC
    ) = 1
)
SELECT * FROM latest
