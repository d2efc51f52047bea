-- Subscribers with outliers repaired, measures scaled, derived features and flags.
WITH training AS (
    SELECT if(isnan(age), NULL, age) AS age, tenure,
           if(isnan(monthly_charges), NULL, monthly_charges) AS monthly,
           if(isnan(total_charges), NULL, total_charges) AS total
    FROM subscribers
),
fences AS (
    SELECT quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.75) AS q3,
           quantile_cont(total, 0.5) AS middle,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM training
),
bounds AS (
    SELECT [min(age), min(tenure), min(monthly), min(coalesce(middle, total))] AS lows,
           [max(age), max(tenure), max(monthly), max(coalesce(middle, total))] AS highs
    FROM training
    LEFT JOIN fences ON total < low OR total > high
),
repaired AS (
    SELECT s.*, [age, tenure, monthly_charges, coalesce(middle, total_charges)] AS measures,
           (SELECT lows FROM bounds) AS lows, (SELECT highs FROM bounds) AS highs
    FROM subscribers s
    LEFT JOIN fences ON NOT isnan(total_charges) AND (total_charges < low OR total_charges > high)
),
scaled AS (
    SELECT *, list_transform(
        measures, lambda v, i: (if(isnan(v), NULL, v) - lows[i]) / nullif(highs[i] - lows[i], 0)
    ) AS x
    FROM repaired
)
SELECT subscriber_id, x[1] AS age, x[2] AS tenure, x[3] AS monthly_charges, x[4] AS total_charges,
       tech_support, online_backup, churn,
       x[2] * contract_type AS tenure_contract, x[3] / nullif(x[4] + 1, 0) AS charges_ratio,
       if(contract_type = 1, 1, 0) AS contract_type_1,
       if(contract_type = 2, 1, 0) AS contract_type_2,
       if(payment_method = 1, 1, 0) AS payment_method_1,
       if(payment_method = 2, 1, 0) AS payment_method_2,
       if(payment_method = 3, 1, 0) AS payment_method_3
FROM scaled
