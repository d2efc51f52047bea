-- Every subscriber, scored by the linear model with the best test accuracy.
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
    LIMIT 1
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
    SELECT subscriber_id, run_id, nullif(list_reduce(
        [intercept] || list_transform(map_entries(weights), lambda w: w.value * features[w.key]),
        lambda total, term: total + term
    ), 'NaN') AS z
    FROM models
    JOIN inputs ON true
)
SELECT subscriber_id, run_id, 1 / (1 + exp(-z)) AS probability, (z > 0)::INTEGER AS prediction
FROM scored
