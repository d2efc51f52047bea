-- Daily agreement of the production and the staging model on logged traffic.
WITH heads AS (
    SELECT stage, model_version AS version, run_id
    FROM model_versions
    WHERE model_name = 'churn_model' AND stage IN ('Production', 'Staging')
    QUALIFY model_version = max(model_version) OVER (PARTITION BY stage)
),
models AS (
    SELECT stage, version, run_id, intercept, weights
    FROM heads
    JOIN training_runs USING (run_id)
    WHERE intercept IS NOT NULL AND weights IS NOT NULL
),
inputs AS (
    SELECT *, MAP {
        'age': age, 'tenure': tenure, 'monthly_charges': monthly_charges,
        'total_charges': total_charges, 'contract_type': contract_type,
        'payment_method': payment_method, 'tech_support': tech_support,
        'online_backup': online_backup
    } AS features
    FROM (SELECT DISTINCT * FROM prediction_log)
),
scored AS (
    SELECT prediction_id, predicted_at, stage, version, nullif(list_reduce(
        [intercept] || list_transform(map_entries(weights), lambda w: w.value * features[w.key]),
        lambda total, term: total + term
    ), 'NaN') AS z
    FROM models
    JOIN inputs ON true
)
SELECT p.predicted_at::DATE AS log_date,
       p.version AS production_version, s.version AS staging_version,
       count(*) FILTER (p.z > 0 AND s.z > 0) AS both_positive,
       count(*) FILTER (p.z > 0 AND s.z <= 0) AS only_production,
       count(*) FILTER (p.z <= 0 AND s.z > 0) AS only_staging,
       count(*) FILTER (p.z <= 0 AND s.z <= 0) AS both_negative,
       count(*) FILTER (p.z IS NULL OR s.z IS NULL) AS unscored
FROM scored p
JOIN scored s USING (prediction_id)
WHERE p.stage = 'Production' AND s.stage = 'Staging'
GROUP BY ALL
