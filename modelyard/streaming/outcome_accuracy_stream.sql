-- Hourly accuracy from the outcomes observed within a day of their prediction.
WITH matches AS (
    SELECT predicted_at, prediction = outcome AS is_right
    FROM prediction_log
    JOIN prediction_outcomes USING (prediction_id)
    WHERE prediction IS NOT NULL AND outcome IS NOT NULL
      AND observed_at BETWEEN predicted_at AND predicted_at + INTERVAL 24 HOURS
    QUALIFY row_number() OVER (
        PARTITION BY prediction_id ORDER BY observed_at DESC, outcome DESC
    ) = 1
)
SELECT date_trunc('hour', predicted_at) AS hour_start, count(*) AS matched,
       count(*) FILTER (is_right) AS correct, correct / matched AS accuracy
FROM matches
GROUP BY hour_start
