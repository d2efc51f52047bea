-- The active runs whose latest drift scores are above their limits. NaN is recognised by its text,
-- because DuckDB's optimiser drops isnan here on the strength of the Parquet statistics.
WITH latest AS (
    SELECT *
    FROM run_metrics
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_key ORDER BY step DESC, logged_at DESC, metric_value DESC
    ) = 1
),
limits (metric_key, alert, threshold) AS (
    VALUES ('data_drift_score', 'DATA_DRIFT_ALERT', 0.1::DOUBLE),
           ('prediction_drift_score', 'PREDICTION_DRIFT_ALERT', 0.2::DOUBLE)
)
SELECT run_id, alert, experiment_id, metric_value AS drift_score, logged_at
FROM latest
JOIN limits USING (metric_key)
JOIN training_runs USING (run_id)
WHERE lifecycle_stage = 'active' AND metric_value > threshold AND metric_value::VARCHAR <> 'nan'
