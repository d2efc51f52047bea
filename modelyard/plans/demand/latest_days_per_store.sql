-- Each store's last twenty reported days, numbered from the oldest.
WITH daily AS (
    SELECT *
    FROM store_demand
    QUALIFY report_id = max(report_id) OVER (PARTITION BY store_id, sale_date)
),
recent AS (
    SELECT *
    FROM daily
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY sale_date DESC) <= 20
)
SELECT store_id, sale_date,
       (row_number() OVER (PARTITION BY store_id ORDER BY sale_date))::INTEGER AS day_no,
       report_id, price_per_kg, demand
FROM recent
