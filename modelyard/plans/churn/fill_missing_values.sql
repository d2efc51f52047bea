-- Subscribers with gaps filled by zero or the mean, less those with other gaps.
WITH filled AS (
    SELECT * REPLACE (
        coalesce(if(isnan(age), NULL, age), avg(if(isnan(age), NULL, age)) OVER ()) AS age,
        coalesce(tenure, avg(tenure) OVER ()) AS tenure,
        coalesce(if(isnan(monthly_charges), NULL, monthly_charges),
                 avg(if(isnan(monthly_charges), NULL, monthly_charges)) OVER ()) AS monthly_charges,
        coalesce(if(isnan(total_charges), NULL, total_charges), 0) AS total_charges,
        coalesce(tech_support, 0) AS tech_support,
        coalesce(online_backup, 0) AS online_backup
    )
    FROM subscribers
)
SELECT * FROM filled WHERE COLUMNS(*) IS NOT NULL
