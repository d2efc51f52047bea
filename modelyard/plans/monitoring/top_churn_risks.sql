-- The hundred subscribers whose latest score is highest.
WITH newest AS (
    SELECT subscriber_id, prediction_id, predicted_at, if(isnan(score), NULL, score) AS score
    FROM prediction_log
    WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subscriber_id ORDER BY predicted_at DESC, prediction_id DESC
    ) = 1
)
SELECT subscriber_id,
       (row_number() OVER (ORDER BY score DESC NULLS LAST, subscriber_id))::INTEGER AS risk_rank,
       prediction_id, predicted_at, score
FROM newest
QUALIFY risk_rank <= 100
