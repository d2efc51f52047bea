-- The rule-based demand estimate of every report, with its ingredients.
WITH features AS (
    SELECT report_id, year(sale_date)::INTEGER AS sale_year,
           month(sale_date)::INTEGER AS sale_month, (isodow(sale_date) >= 6)::INTEGER AS weekend,
           1 + 0.03::DOUBLE * (sale_year - year(min(sale_date) OVER (PARTITION BY store_id)))
               AS inflation,
           round(sin(2 * pi() * (sale_month - 3) / 12), 9) AS harvest,
           if(sale_month IN (4, 10), 1, promo) AS promo_flag,
           if(isnan(price_per_kg), NULL, price_per_kg) AS price
    FROM store_demand
)
SELECT * EXCLUDE (price),
       (1000 - 50 * price + 50 * harvest + 200 * promo_flag + 300 * weekend) * inflation AS estimate
FROM features
