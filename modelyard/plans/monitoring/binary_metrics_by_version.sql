-- The live quality of each served version.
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
),
cells AS (
    SELECT model_version,
           count(*) FILTER (outcome = 1 AND prediction = 1) AS tp,
           count(*) FILTER (outcome = 0 AND prediction = 1) AS fp,
           count(*) FILTER (outcome = 1 AND prediction = 0) AS fn,
           count(*) FILTER (outcome = 0 AND prediction = 0) AS tn
    FROM labelled
    GROUP BY ALL
)
SELECT *,
       coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       f1 >= 0.75 AS meets_gate
FROM cells
