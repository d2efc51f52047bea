-- The version and run behind every address that callers use.
WITH addresses AS (
    SELECT model_uri, count(DISTINCT request_id) AS requests,
           split_part(model_uri, '/', 2) AS owner, split_part(model_uri, '/', 3) AS selector,
           CASE WHEN regexp_full_match(model_uri, 'models:/[^/]+/[0-9]+') THEN 'version'
                WHEN regexp_full_match(model_uri, 'models:/[^/]+/[^/]+') THEN 'stage'
                WHEN regexp_full_match(model_uri, 'runs:/[^/]+/[^/]+') THEN 'run'
                ELSE 'invalid' END AS kind
    FROM scoring_requests
    WHERE model_uri IS NOT NULL
    GROUP BY model_uri
),
targets AS (
    SELECT model_uri, kind, v.model_version IS NOT NULL OR r.run_id IS NOT NULL AS resolved,
           v.model_version, coalesce(v.run_id, r.run_id) AS run_id, requests
    FROM addresses
    LEFT JOIN model_versions v ON v.model_name = owner AND (
        kind = 'version' AND v.model_version = try_cast(selector AS BIGINT)
        OR kind = 'stage' AND v.stage = selector
    )
    LEFT JOIN training_runs r ON kind = 'run' AND r.run_id = owner AND r.model_path = selector
    QUALIFY row_number() OVER (PARTITION BY model_uri ORDER BY v.model_version DESC) = 1
)
SELECT * FROM targets
