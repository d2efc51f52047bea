WITH used AS (
    SELECT model_uri, min(received_at) AS first_used,
           split_part(model_uri, '/', 2) AS owner, split_part(model_uri, '/', 3) AS selector
    FROM scoring_requests
    WHERE regexp_full_match(model_uri, '(models|runs):/[^/]+/[^/]+')
    GROUP BY model_uri
), registered AS (
    SELECT model_uri, first_used, run_id, source_uri
    FROM used JOIN model_versions ON model_name = owner
    WHERE starts_with(model_uri, 'models:')
      AND if(regexp_full_match(selector, '[0-9]+'),
             model_version = try_cast(selector AS BIGINT), stage = selector)
    QUALIFY row_number() OVER (PARTITION BY model_uri ORDER BY model_version DESC) = 1
), found AS (
    FROM registered
    UNION ALL
    SELECT model_uri, first_used, run_id, model_uri
    FROM used JOIN training_runs ON run_id = owner AND model_path = selector
    WHERE starts_with(model_uri, 'runs:')
)
SELECT model_name, model_version, run_id, source_uri, stage,
       tags['address'] AS tag_address, tags['team'] AS tag_team, false AS is_new
FROM model_versions
UNION ALL
SELECT 'my_model',
       row_number() OVER (ORDER BY first_used, model_uri) + (
           SELECT coalesce(max(model_version), 0) FROM model_versions WHERE model_name = 'my_model'
       ),
       run_id, source_uri, 'None', model_uri, 'platform', true
FROM found
