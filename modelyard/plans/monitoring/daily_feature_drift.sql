-- The stability index of every feature and day against the subscribers. Baseline rows have no
-- period. The small margin keeps a decile between two equal values from falling below them by a
-- rounding error.
WITH cells AS (
    SELECT predicted_at::DATE AS log_date,
           unnest(['age', 'tenure', 'monthly_charges', 'total_charges', 'contract_type',
                   'payment_method', 'tech_support', 'online_backup']) AS feature,
           nullif(unnest([age, tenure, monthly_charges, total_charges, contract_type,
                          payment_method, tech_support, online_backup]), 'NaN') AS x
    FROM (SELECT DISTINCT * FROM prediction_log UNION ALL BY NAME SELECT * FROM subscribers)
),
deciles AS (
    SELECT feature, quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
    FROM cells
    WHERE log_date IS NULL
    GROUP BY feature
),
counts AS (
    SELECT log_date, feature, count(*) AS n,
           CASE WHEN x IS NULL
                     OR feature NOT IN ('age', 'tenure', 'monthly_charges', 'total_charges') THEN x
                ELSE len(list_filter(coalesce(edges, []), lambda edge: edge < x - 1e-9)) END AS bin
    FROM cells
    LEFT JOIN deciles USING (feature)
    GROUP BY log_date, feature, bin
),
shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY log_date, feature) AS share FROM counts
),
periods AS (
    SELECT log_date, feature, sum(n)::BIGINT AS predictions
    FROM counts
    WHERE log_date IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT t.log_date, t.feature, predictions, bin,
           greatest(max(share) FILTER (s.log_date IS NOT NULL), 0.0001) AS p,
           greatest(max(share) FILTER (s.log_date IS NULL), 0.0001) AS q
    FROM periods t
    JOIN shares s ON s.feature = t.feature AND coalesce(s.log_date = t.log_date, true)
    GROUP BY ALL
),
scores AS (
    SELECT log_date, feature, predictions, sum((p - q) * ln(p / q)) AS drift_score
    FROM pairs
    GROUP BY ALL
)
SELECT *, drift_score > 0.1 AS drifted FROM scores
