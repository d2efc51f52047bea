-- Every report, with demand beyond its store's fences replaced by the median.
WITH quartiles AS (
    SELECT store_id, quantile_cont(demand, 0.25) AS q1, quantile_cont(demand, 0.5) AS middle,
           quantile_cont(demand, 0.75) AS q3
    FROM store_demand
    WHERE NOT isnan(demand)
    GROUP BY store_id
),
judged AS (
    SELECT *, coalesce(
        if(isnan(demand), NULL, demand) NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1),
        false
    ) AS replaced
    FROM store_demand
    LEFT JOIN quartiles USING (store_id)
)
SELECT report_id, store_id, sale_date,
       if(replaced, middle, if(isnan(demand), NULL, demand)) AS demand, replaced
FROM judged
