-- The registry, with a new version for every run that awaits one.
WITH highest AS (
    SELECT model_name AS registered_name, max(model_version) AS top FROM model_versions GROUP BY ALL
)
SELECT model_name, model_version, run_id, source_uri, stage, false AS is_new
FROM model_versions
UNION ALL
SELECT registered_name,
       coalesce(top, 0)
           + row_number() OVER (PARTITION BY registered_name ORDER BY start_time, run_id),
       run_id, 'runs:/' || run_id || '/' || model_path, 'None', true
FROM training_runs r
LEFT JOIN highest USING (registered_name)
WHERE status = 'FINISHED' AND lifecycle_stage = 'active'
  AND model_path IS NOT NULL AND registered_name IS NOT NULL
  AND NOT EXISTS (
      FROM model_versions v WHERE v.model_name = r.registered_name AND v.run_id = r.run_id
  )
