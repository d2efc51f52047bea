-- Each subscriber's earliest prediction.
SELECT prediction_id, subscriber_id, model_version, predicted_at, score, prediction
FROM prediction_log
QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY predicted_at, prediction_id) = 1
