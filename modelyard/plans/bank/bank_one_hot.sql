-- A flag for every level but the first of country, gender and card tier.
WITH named AS (
    SELECT row_no,
           ['geography_' || geography, 'gender_' || gender, 'card_tier_' || card_tier] AS own
    FROM bank_customers
),
levels AS (
    SELECT list_sort(list_distinct(list(own[1])))[2:] || list_sort(list_distinct(list(own[2])))[2:]
               || list_sort(list_distinct(list(own[3])))[2:] AS all_names
    FROM named
),
paired AS (
    SELECT *, (SELECT all_names FROM levels) AS all_names FROM named
)
SELECT row_no,
       list_transform(all_names, lambda flag: list_contains(own, flag)::INTEGER) AS flags,
       list_filter(all_names, lambda flag: list_contains(own, flag)) AS flags_set
FROM paired
