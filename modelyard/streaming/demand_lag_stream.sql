-- Each store's daily demand beside that of its preceding reported day.
WITH daily AS (
    SELECT *
    FROM store_demand
    QUALIFY report_id = max(report_id) OVER (PARTITION BY store_id, sale_date)
)
SELECT store_id, sale_date, report_id, if(isnan(daily.demand), NULL, daily.demand) AS demand,
       lag(sale_date) OVER series AS previous_date,
       lag(if(isnan(daily.demand), NULL, daily.demand)) OVER series AS previous_days_demand
FROM daily
WINDOW series AS (PARTITION BY store_id ORDER BY sale_date)
