-- Every report, with gaps in weather and price taken from the store's next value.
WITH filled AS (
    SELECT report_id, store_id, sale_date,
           first(if(isnan(average_temperature), NULL, average_temperature) IGNORE NULLS) OVER ahead
               AS temperature,
           first(if(isnan(rainfall), NULL, rainfall) IGNORE NULLS) OVER ahead AS rain,
           first(if(isnan(price_per_kg), NULL, price_per_kg) IGNORE NULLS) OVER ahead AS price,
           list_filter([average_temperature, rainfall, price_per_kg], lambda v: NOT isnan(v)) AS own
    FROM store_demand
    WINDOW ahead AS (
        PARTITION BY store_id ORDER BY sale_date, report_id
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )
)
SELECT report_id, store_id, sale_date, temperature AS average_temperature, rain AS rainfall,
       price AS price_per_kg, (list_count([temperature, rain, price]) - len(own))::INTEGER AS filled
FROM filled
