-- The size of each loaded table, and whether it holds any row.
SELECT 'bank_customers' AS table_name, count(*) AS row_count, count(*) > 0 AS passed
FROM bank_customers
UNION ALL SELECT 'subscribers', count(*), count(*) > 0 FROM subscribers
UNION ALL SELECT 'store_demand', count(*), count(*) > 0 FROM store_demand
