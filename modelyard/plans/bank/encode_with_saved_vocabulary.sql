-- The unlabelled customers, coded with the values seen among the labelled ones.
WITH labelled AS (
    UNPIVOT (SELECT card_tier, branch, joined_on FROM bank_customers WHERE exited IS NOT NULL)
    ON COLUMNS(*) INTO NAME column_name VALUE word
),
vocabulary AS (
    SELECT DISTINCT *, dense_rank() OVER (PARTITION BY column_name ORDER BY word) - 1 AS code
    FROM labelled
)
SELECT row_no, coalesce(t.code, -1) AS card_tier, coalesce(b.code, -1) AS branch,
       coalesce(j.code, -1) AS joined_on,
       (c.card_tier IS NOT NULL AND t.code IS NULL)::INTEGER
           + (c.branch IS NOT NULL AND b.code IS NULL)::INTEGER
           + (c.joined_on IS NOT NULL AND j.code IS NULL)::INTEGER AS unseen_values
FROM bank_customers c
LEFT JOIN vocabulary t ON t.column_name = 'card_tier' AND t.word = c.card_tier
LEFT JOIN vocabulary b ON b.column_name = 'branch' AND b.word = c.branch
LEFT JOIN vocabulary j ON j.column_name = 'joined_on' AND j.word = c.joined_on
WHERE exited IS NULL
