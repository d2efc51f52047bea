-- Every prediction with its latest known outcome.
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
SELECT prediction_id, subscriber_id, predicted_at, prediction, outcome, observed_at,
       prediction = outcome AS correct
FROM labelled
