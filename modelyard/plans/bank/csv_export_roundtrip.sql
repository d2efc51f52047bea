-- The customers with NaN and empty text as null, which is all that CSV loses.
SELECT * REPLACE (
    nullif(surname, '') AS surname, nullif(geography, '') AS geography,
    nullif(gender, '') AS gender, nullif(card_tier, '') AS card_tier,
    nullif(branch, '') AS branch, nullif(joined_on, '') AS joined_on,
    if(isnan(balance), NULL, balance) AS balance, if(isnan(salary), NULL, salary) AS salary
)
FROM bank_customers
