-- The stored model with the best test accuracy in each active experiment.
WITH measured AS (
    SELECT run_id, last(metric_value ORDER BY step, logged_at, metric_value) AS test_accuracy
    FROM run_metrics
    WHERE metric_key = 'test_accuracy'
    GROUP BY run_id
    HAVING NOT isnan(test_accuracy)
)
SELECT experiment_id, experiment_name, run_id, test_accuracy,
       'runs:/' || run_id || '/' || model_path AS model_uri,
       count(*) OVER (PARTITION BY experiment_id) AS candidates
FROM training_runs r
JOIN experiments e USING (experiment_id)
JOIN measured USING (run_id)
WHERE r.lifecycle_stage = 'active' AND e.lifecycle_stage = 'active'
  AND model_path IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY experiment_id ORDER BY test_accuracy DESC, start_time DESC, run_id
) = 1
