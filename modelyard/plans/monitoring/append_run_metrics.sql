-- The metric history, with the daily serving results that it does not hold yet.
WITH daily AS (
    SELECT run_id, model_version, predicted_at::DATE - DATE '1970-01-01' AS step,
           (predicted_at::DATE + 1)::TIMESTAMP AS day_end,
           count(*)::DOUBLE AS served, count(*) FILTER (prediction = 1) / count(*) AS rate
    FROM (SELECT DISTINCT * FROM prediction_log)
    JOIN model_versions USING (model_version)
    WHERE prediction IS NOT NULL AND model_name = 'churn_model' AND run_id IS NOT NULL
    GROUP BY ALL
),
added AS (
    SELECT run_id, 'served_rows', served, step, day_end FROM daily
    UNION SELECT run_id, 'positive_rate', rate, step, day_end FROM daily
    EXCEPT SELECT * FROM run_metrics
)
SELECT * FROM run_metrics UNION ALL SELECT * FROM added
