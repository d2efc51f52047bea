-- The test accuracy of an experiment's finished runs, by parameter value.
WITH measured AS (
    SELECT run_id, last(metric_value ORDER BY step, logged_at, metric_value) AS test_accuracy
    FROM run_metrics
    WHERE metric_key = 'test_accuracy'
    GROUP BY run_id
    HAVING NOT isnan(test_accuracy)
),
settings AS (
    SELECT experiment_id, run_id, start_time, test_accuracy,
           unnest(map_keys(params)) AS param_key, unnest(map_values(params)) AS param_value
    FROM training_runs
    JOIN measured USING (run_id)
    WHERE lifecycle_stage = 'active' AND status = 'FINISHED'
)
SELECT experiment_id, param_key, param_value, count(*) AS runs,
       avg(test_accuracy) AS mean_accuracy, max(test_accuracy) AS best_accuracy,
       first(run_id ORDER BY test_accuracy DESC, start_time DESC, run_id) AS best_run_id
FROM settings
WHERE param_value IS NOT NULL
GROUP BY ALL
