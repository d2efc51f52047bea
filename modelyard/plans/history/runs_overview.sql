-- Every active run with its experiment and latest headline metrics.
WITH latest AS (
    SELECT *
    FROM run_metrics
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_key ORDER BY step DESC, logged_at DESC, metric_value DESC
    ) = 1
),
per_run AS (
    SELECT run_id, count(*) AS keys,
           max(metric_value) FILTER (metric_key = 'accuracy') AS accuracy,
           max(metric_value) FILTER (metric_key = 'f1_score') AS f1_score,
           max(metric_value) FILTER (metric_key = 'test_accuracy') AS test_accuracy,
           max(metric_value) FILTER (metric_key = 'rmse') AS rmse,
           max(metric_value) FILTER (metric_key = 'loss') AS loss
    FROM latest
    GROUP BY run_id
)
SELECT run_id, experiment_name, run_name, status, start_time, params['model_name'] AS model_type,
       r.tags['team'] AS team, coalesce(keys, 0) AS metric_keys,
       accuracy, f1_score, test_accuracy, rmse, loss
FROM training_runs r
LEFT JOIN experiments USING (experiment_id)
LEFT JOIN per_run USING (run_id)
WHERE r.lifecycle_stage = 'active'
