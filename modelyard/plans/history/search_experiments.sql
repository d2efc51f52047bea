-- The active experiments, with their run activity.
SELECT e.experiment_id, experiment_name, artifact_location, e.tags['team'] AS team,
       epoch_ms(creation_time) AS created_at, count(run_id) AS active_runs,
       max(start_time) AS last_run_at
FROM experiments e
LEFT JOIN training_runs r ON r.experiment_id = e.experiment_id AND r.lifecycle_stage = 'active'
WHERE e.lifecycle_stage = 'active'
GROUP BY ALL
