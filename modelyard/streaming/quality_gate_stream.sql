-- Per hour, how many predictions came with missing features.
WITH judged AS (
    SELECT predicted_at, 8 - len(list_filter(
        [age, tenure, monthly_charges, total_charges,
         contract_type, payment_method, tech_support, online_backup],
        lambda x: NOT isnan(x)
    )) AS gaps
    FROM (SELECT DISTINCT * FROM prediction_log)
)
SELECT date_trunc('hour', predicted_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (gaps > 0) AS incomplete_rows, sum(gaps)::BIGINT AS missing_values,
       if(incomplete_rows = 0, 'quality_passed', 'quality_failed') AS quality
FROM judged
GROUP BY hour_start
