-- The highest version of every model in each stage.
SELECT model_name, stage, model_version, run_id, source_uri, count(*) OVER peers AS versions
FROM model_versions
WINDOW peers AS (PARTITION BY model_name, stage)
QUALIFY model_version = max(model_version) OVER peers
