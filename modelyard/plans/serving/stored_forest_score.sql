-- The log, scored by walking every tree of the newest stored forest.
WITH RECURSIVE forest AS (
    SELECT run_id, trees
    FROM training_runs
    WHERE lifecycle_stage = 'active' AND len(trees) > 0
    ORDER BY start_time DESC, run_id
    LIMIT 1
),
tree_list AS (
    SELECT generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM forest
),
nodes AS (
    SELECT tree_no, generate_subscripts(tree, 1) AS place, unnest(tree) AS node FROM tree_list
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
walks AS (
    SELECT prediction_id, features, tree_no, place, node
    FROM inputs
    JOIN nodes ON place = 1
    UNION ALL
    SELECT prediction_id, features, n.tree_no, n.place, n.node
    FROM walks w
    JOIN nodes n ON n.tree_no = w.tree_no AND n.place = 2 * w.place
        + (nullif(features[w.node.feature], 'NaN')
           > if(isnan(w.node.threshold), NULL, w.node.threshold))::INTEGER
),
leaves AS (
    SELECT prediction_id, avg(node.churn_share) AS probability
    FROM walks
    WHERE node.feature IS NULL AND NOT isnan(node.churn_share)
    GROUP BY prediction_id
    HAVING count(*) = (SELECT len(trees) FROM forest)
)
SELECT prediction_id, (SELECT run_id FROM forest) AS run_id, probability,
       (probability > 0.5)::INTEGER AS prediction
FROM inputs
LEFT JOIN leaves USING (prediction_id)
WHERE EXISTS (FROM forest)
