-- The stability index of each version's hourly classes against its first day.
WITH classes AS (
    SELECT model_version, date_trunc('hour', predicted_at) AS hour_start, prediction, count(*) AS n
    FROM (SELECT DISTINCT * FROM prediction_log)
    WHERE prediction IS NOT NULL
    GROUP BY ALL
),
counts AS (
    SELECT *, hour_start < min(hour_start) OVER (PARTITION BY model_version) + INTERVAL 24 HOURS
                  AS is_baseline
    FROM classes
),
pairs AS (
    SELECT h.model_version, h.hour_start, prediction,
           sum(if(is_baseline, 0, n)) AS now, sum(if(is_baseline, n, 0)) AS base
    FROM (SELECT DISTINCT model_version, hour_start FROM counts WHERE NOT is_baseline) h
    JOIN counts c ON c.model_version = h.model_version
        AND (is_baseline OR c.hour_start = h.hour_start)
    GROUP BY ALL
),
shares AS (
    SELECT *, greatest(now / sum(now) OVER period, 0.0001) AS p,
           greatest(base / sum(base) OVER period, 0.0001) AS q
    FROM pairs
    WINDOW period AS (PARTITION BY model_version, hour_start)
)
SELECT model_version, hour_start, sum(now)::BIGINT AS predictions,
       sum(if(prediction = 1, now, 0)) / sum(now) AS positive_share,
       sum(if(prediction = 1, base, 0)) / sum(base) AS baseline_share,
       sum((p - q) * ln(p / q)) AS drift_score, drift_score > 0.2 AS drifted
FROM shares
GROUP BY model_version, hour_start
