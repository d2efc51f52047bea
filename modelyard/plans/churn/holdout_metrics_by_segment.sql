-- The production churn model, tested on the subscribers of each code value.
WITH heads AS (
    SELECT stage, model_version AS version, run_id
    FROM model_versions
    WHERE model_name = 'churn_model' AND stage = 'Production'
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
    FROM subscribers
),
scored AS (
    SELECT inputs.*, nullif(list_reduce(
        [intercept] || list_transform(map_entries(weights), lambda w: w.value * features[w.key]),
        lambda total, term: total + term
    ), 'NaN') AS z
    FROM models
    JOIN inputs ON true
),
segments AS (
    SELECT churn, z,
           unnest(['contract_type', 'payment_method', 'tech_support', 'online_backup']) AS feature,
           unnest([contract_type, payment_method, tech_support, online_backup])::VARCHAR AS segment
    FROM scored
),
cells AS (
    SELECT feature, segment, count(*) AS total,
           count(*) FILTER (churn = 1 AND z > 0) AS tp,
           count(*) FILTER (churn = 0 AND z > 0) AS fp,
           count(*) FILTER (churn = 1 AND z <= 0) AS fn,
           count(*) FILTER (churn = 0 AND z <= 0) AS tn
    FROM segments
    GROUP BY ALL
)
SELECT feature, segment, tp + fp + fn + tn AS scored_rows,
       total - (tp + fp + fn + tn) AS skipped_rows,
       coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM cells
