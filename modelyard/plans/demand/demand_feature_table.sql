-- One feature row per store and day, the previous demand filled backwards.
WITH daily AS (
    SELECT *
    FROM store_demand
    QUALIFY report_id = max(report_id) OVER (PARTITION BY store_id, sale_date)
),
lagged AS (
    SELECT *, lag(if(isnan(demand), NULL, demand)) OVER (PARTITION BY store_id ORDER BY sale_date)
                  AS earlier
    FROM daily
)
SELECT store_id, sale_date,
       if(isnan(average_temperature), NULL, average_temperature) AS average_temperature,
       if(isnan(rainfall), NULL, rainfall) AS rainfall,
       (isodow(sale_date) >= 6)::INTEGER AS weekend, holiday,
       if(isnan(price_per_kg), NULL, price_per_kg) AS price_per_kg, promo,
       if(isnan(demand), NULL, demand) AS demand,
       first(earlier IGNORE NULLS) OVER (
           PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
       ) AS previous_days_demand
FROM lagged
