-- Each version's accuracy per hour of prediction.
WITH outcomes AS (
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
)
SELECT date_trunc('hour', predicted_at) AS hour_start, model_version, count(*) AS predictions,
       count(*) - count(prediction) AS failed, count(prediction = outcome) AS labelled,
       avg((prediction = outcome)::INTEGER) AS accuracy
FROM labelled
GROUP BY ALL
