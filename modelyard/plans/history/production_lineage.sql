-- The origin of each production model, and the best version that is not archived.
WITH measured AS (
    SELECT run_id, last(metric_value ORDER BY step, logged_at, metric_value) AS test_accuracy
    FROM run_metrics
    WHERE metric_key = 'test_accuracy'
    GROUP BY run_id
    HAVING NOT isnan(test_accuracy)
),
served AS (
    SELECT model_name, model_version, run_id
    FROM model_versions
    WHERE stage = 'Production'
    QUALIFY model_version = max(model_version) OVER (PARTITION BY model_name)
),
best AS (
    SELECT model_name, model_version AS best_version, test_accuracy AS best_accuracy
    FROM model_versions
    JOIN measured USING (run_id)
    WHERE stage <> 'Archived'
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY test_accuracy DESC, model_version DESC
    ) = 1
)
SELECT model_name, model_version, run_id, start_time AS trained_at, experiment_name, test_accuracy,
       best_version, best_accuracy, coalesce(best_accuracy > test_accuracy, false) AS outperformed
FROM served
LEFT JOIN training_runs USING (run_id)
LEFT JOIN experiments USING (experiment_id)
LEFT JOIN measured USING (run_id)
LEFT JOIN best USING (model_name)
