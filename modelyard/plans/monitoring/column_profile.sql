-- Counts, mean, deviation and range of each served feature, per version.
WITH cells AS (
    SELECT model_version,
           unnest(['age', 'tenure', 'monthly_charges', 'total_charges', 'contract_type',
                   'payment_method', 'tech_support', 'online_backup']) AS feature,
           nullif(unnest([age, tenure, monthly_charges, total_charges, contract_type,
                          payment_method, tech_support, online_backup]), 'NaN') AS x
    FROM (SELECT DISTINCT * FROM prediction_log)
)
SELECT model_version, feature, count(*) AS row_count, count(*) - count(x) AS missing_count,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM cells
GROUP BY ALL
