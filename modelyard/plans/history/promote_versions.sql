-- Every version's stage after each name's highest one has faced the F1 gate.
WITH measured AS (
    SELECT run_id, last(metric_value ORDER BY step, logged_at, metric_value) AS f1_score
    FROM run_metrics
    WHERE metric_key = 'f1_score'
    GROUP BY run_id
    HAVING NOT isnan(f1_score)
),
decided AS (
    SELECT model_name, model_version, f1_score, v.stage AS previous_stage,
           if(f1_score >= 0.75
                  AND model_version = max(model_version) OVER (PARTITION BY model_name),
              'Production', v.stage) AS stage
    FROM model_versions v
    LEFT JOIN measured USING (run_id)
)
SELECT *, stage <> previous_stage AS promoted FROM decided
