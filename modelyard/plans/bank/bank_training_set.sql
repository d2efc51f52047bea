-- The coded features of the complete customers, beside their label.
WITH coded AS (
    SELECT * EXCLUDE (customer_id, surname) REPLACE (
        dense_rank() OVER (ORDER BY geography) - 1 AS geography,
        dense_rank() OVER (ORDER BY gender) - 1 AS gender,
        dense_rank() OVER (ORDER BY card_tier) - 1 AS card_tier,
        dense_rank() OVER (ORDER BY branch) - 1 AS branch,
        dense_rank() OVER (ORDER BY joined_on) - 1 AS joined_on
    )
    FROM bank_customers
    WHERE COLUMNS(* EXCLUDE (customer_id, surname)) IS NOT NULL
      AND NOT isnan(balance) AND NOT isnan(salary)
),
matrix AS (
    SELECT row_no, exited,
           [credit_score, geography, gender, age, tenure, balance, products, has_card, is_active,
            salary, card_tier, branch, joined_on]::DOUBLE[] AS features
    FROM coded
)
SELECT row_no, features, exited AS label FROM matrix
