-- Hourly accuracy, and drift against the subscribers. Baseline rows have no period. The small
-- margin keeps a decile between two equal values from falling below them by a rounding error.
WITH cells AS (
    SELECT date_trunc('hour', predicted_at) AS hour_start,
           unnest(['age', 'tenure', 'monthly_charges', 'total_charges']) AS feature,
           nullif(unnest([age, tenure, monthly_charges, total_charges]), 'NaN') AS x
    FROM (SELECT DISTINCT * FROM prediction_log UNION ALL BY NAME SELECT * FROM subscribers)
),
deciles AS (
    SELECT feature, quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
    FROM cells
    WHERE hour_start IS NULL
    GROUP BY feature
),
counts AS (
    SELECT hour_start, feature, count(*) AS n,
           CASE WHEN x IS NULL THEN x
                ELSE len(list_filter(coalesce(edges, []), lambda edge: edge < x - 1e-9)) END AS bin
    FROM cells
    LEFT JOIN deciles USING (feature)
    GROUP BY hour_start, feature, bin
    UNION ALL
    SELECT NULL, 'class', count(*), churn FROM subscribers WHERE churn IN (0, 1) GROUP BY churn
    UNION ALL
    SELECT date_trunc('hour', predicted_at), 'class', count(DISTINCT prediction_id), prediction
    FROM prediction_log
    WHERE prediction IN (0, 1)
    GROUP BY ALL
),
shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY hour_start, feature) AS share FROM counts
),
periods AS (
    SELECT hour_start, feature, sum(n)::BIGINT AS predictions
    FROM counts
    WHERE hour_start IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT t.hour_start, t.feature, predictions, bin,
           greatest(max(share) FILTER (s.hour_start IS NOT NULL), 0.0001) AS p,
           greatest(max(share) FILTER (s.hour_start IS NULL), 0.0001) AS q
    FROM periods t
    JOIN shares s ON s.feature = t.feature AND coalesce(s.hour_start = t.hour_start, true)
    GROUP BY ALL
),
scores AS (
    SELECT hour_start, feature, predictions, sum((p - q) * ln(p / q)) AS drift_score
    FROM pairs
    GROUP BY ALL
),
outcomes AS (
    SELECT *
    FROM prediction_outcomes
    WHERE outcome IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prediction_id ORDER BY observed_at DESC, outcome DESC
    ) = 1
),
labelled AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM prediction_log)
    LEFT JOIN outcomes USING (prediction_id)
),
hours AS (
    SELECT date_trunc('hour', predicted_at) AS hour_start, count(*) AS predictions,
           avg((prediction = outcome)::INTEGER) AS accuracy
    FROM labelled
    GROUP BY ALL
)
SELECT hour_start, h.predictions, accuracy,
       max(drift_score) FILTER (feature <> 'class') AS data_drift_score,
       max(drift_score) FILTER (feature = 'class') AS prediction_drift_score,
       coalesce(data_drift_score > 0.1, false) AS data_drift_alert,
       coalesce(prediction_drift_score > 0.2, false) AS prediction_drift_alert
FROM hours h
JOIN scores USING (hour_start)
GROUP BY hour_start, h.predictions, accuracy
