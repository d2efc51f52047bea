-- Per store, the errors of predicting each day by the one before.
WITH daily AS (
    SELECT *
    FROM store_demand
    QUALIFY report_id = max(report_id) OVER (PARTITION BY store_id, sale_date)
),
errors AS (
    SELECT store_id, demand,
           demand - lag(demand) OVER (PARTITION BY store_id ORDER BY sale_date) AS error
    FROM daily
)
SELECT store_id, count(*) AS pairs, avg(abs(error)) AS mae, avg(error * error) AS mse,
       sqrt(mse) AS rmse,
       CASE WHEN pairs = 1 THEN NULL
            WHEN min(demand) = max(demand) THEN if(mae = 0, 1, 0)
            ELSE 1 - mse / var_pop(demand) END AS r2
FROM errors
WHERE NOT isnan(error)
GROUP BY store_id
