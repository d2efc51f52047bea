-- The predictions whose total charges are not beyond the fences of the whole log.
WITH predictions AS (
    SELECT DISTINCT prediction_id, subscriber_id,
           if(isnan(total_charges), NULL, total_charges) AS total_charges
    FROM prediction_log
),
quartiles AS (
    SELECT quantile_cont(total_charges, 0.25) AS q1, quantile_cont(total_charges, 0.75) AS q3
    FROM predictions
)
SELECT *
FROM predictions
WHERE total_charges IS NULL
   OR total_charges BETWEEN (SELECT q1 - 1.5 * (q3 - q1) FROM quartiles)
                        AND (SELECT q3 + 1.5 * (q3 - q1) FROM quartiles)
