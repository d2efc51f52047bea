-- The ten coded features with the highest ANOVA F. All features have the same degrees of freedom,
-- so the ratio of the sums of squares ranks them.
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
),
cells AS (
    SELECT exited, generate_subscripts(features, 1) AS place, unnest(features) AS x FROM matrix
),
centred AS (
    SELECT *, avg(x) OVER (PARTITION BY place) AS mean,
           avg(x) OVER (PARTITION BY place, exited) AS class_mean
    FROM cells
),
best AS (
    SELECT place
    FROM centred
    GROUP BY place
    ORDER BY if(min(x) = max(x), -1, sum((class_mean - mean) ^ 2) / sum((x - class_mean) ^ 2)) DESC,
             place DESC
    LIMIT 10
),
chosen AS (
    SELECT *, (SELECT list(place ORDER BY place) FROM best) AS places FROM matrix
)
SELECT row_no,
       array_to_string(list_select(
           ['credit_score', 'geography', 'gender', 'age', 'tenure', 'balance', 'products',
            'has_card', 'is_active', 'salary', 'card_tier', 'branch', 'joined_on'], places
       ), ',') AS feature_names,
       list_select(features, places) AS features, exited
FROM chosen
