-- The reports within three sample deviations of their store's mean.
SELECT report_id, store_id, sale_date, demand
FROM store_demand
WHERE NOT isnan(demand)
WINDOW store AS (PARTITION BY store_id)
QUALIFY min(demand) OVER store < max(demand) OVER store
    AND abs(demand - avg(demand) OVER store) < 3 * stddev_samp(demand) OVER store
