-- The twenty linear models with the best logged accuracy, tested on all subscribers.
WITH measured AS (
    SELECT run_id, last(metric_value ORDER BY step, logged_at, metric_value) AS test_accuracy
    FROM run_metrics
    WHERE metric_key = 'test_accuracy'
    GROUP BY run_id
    HAVING NOT isnan(test_accuracy)
),
models AS (
    SELECT run_id, test_accuracy, intercept, weights
    FROM training_runs
    JOIN measured USING (run_id)
    WHERE lifecycle_stage = 'active' AND intercept IS NOT NULL AND weights IS NOT NULL
    ORDER BY test_accuracy DESC, start_time DESC, run_id
    LIMIT 20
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
    SELECT run_id, test_accuracy, churn, nullif(list_reduce(
        [intercept] || list_transform(map_entries(weights), lambda w: w.value * features[w.key]),
        lambda total, term: total + term
    ), 'NaN') AS z
    FROM models
    LEFT JOIN inputs ON true
),
cells AS (
    SELECT run_id, test_accuracy,
           count(*) FILTER (churn = 1 AND z > 0) AS tp,
           count(*) FILTER (churn = 0 AND z > 0) AS fp,
           count(*) FILTER (churn = 1 AND z <= 0) AS fn,
           count(*) FILTER (churn = 0 AND z <= 0) AS tn
    FROM scored
    GROUP BY ALL
)
SELECT run_id, test_accuracy AS logged_accuracy, tp + fp + fn + tn AS scored_rows,
       coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM cells
