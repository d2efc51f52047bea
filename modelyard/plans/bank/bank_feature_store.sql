-- The complete customers, with all text as codes.
SELECT row_no, credit_score,
       CASE geography WHEN 'France' THEN 0 WHEN 'Spain' THEN 1 WHEN 'Germany' THEN 2 END
           AS geography,
       CASE gender WHEN 'Female' THEN 0 WHEN 'Male' THEN 1 END AS gender,
       age, tenure, balance, products, has_card, is_active, salary,
       dense_rank() OVER (ORDER BY card_tier) - 1 AS card_tier,
       dense_rank() OVER (ORDER BY branch) - 1 AS branch,
       dense_rank() OVER (ORDER BY joined_on) - 1 AS joined_on,
       exited
FROM bank_customers
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(balance) AND NOT isnan(salary)
