-- The live confusion matrix per contract type on the subscriber's record.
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
    SELECT coalesce(s.contract_type::VARCHAR, 'unknown') AS segment, outcome, prediction,
           count(*) AS cell_count
    FROM labelled
    LEFT JOIN subscribers s USING (subscriber_id)
    WHERE outcome IS NOT NULL AND prediction IS NOT NULL
    GROUP BY ALL
)
SELECT *, cell_count / sum(cell_count) OVER (PARTITION BY segment, outcome) AS share_of_outcome
FROM cells
