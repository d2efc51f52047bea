-- Each prediction beside the same subscriber's previous one.
SELECT prediction_id, subscriber_id, if(isnan(p.score), NULL, p.score) AS score,
       lag(if(isnan(p.score), NULL, p.score)) OVER history AS previous_score,
       coalesce(prediction <> lag(prediction) OVER history, false) AS flipped
FROM (SELECT DISTINCT * FROM prediction_log) p
WHERE subscriber_id IS NOT NULL
WINDOW history AS (PARTITION BY subscriber_id ORDER BY predicted_at, prediction_id)
