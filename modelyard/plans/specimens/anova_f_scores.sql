-- The one-way ANOVA F of each measurement over the species.
WITH names AS (
    SELECT unnest(['leaf_length', 'leaf_width', 'bloom_length', 'bloom_width']) AS feature
),
complete AS (
    SELECT *
    FROM specimens
    WHERE species IS NOT NULL AND NOT isnan(leaf_length + leaf_width + bloom_length + bloom_width)
),
cells AS (
    UNPIVOT complete ON leaf_length, leaf_width, bloom_length, bloom_width INTO NAME feature VALUE x
),
centred AS (
    SELECT *, avg(x) OVER (PARTITION BY feature) AS mean,
           avg(x) OVER (PARTITION BY feature, species) AS class_mean
    FROM cells
),
sums AS (
    SELECT feature, count(x) AS rows_used, count(DISTINCT species) AS classes,
           sum((class_mean - mean) ^ 2) AS ssb, sum((x - class_mean) ^ 2) AS ssw,
           count(DISTINCT (species, x)) > classes AS varies_within
    FROM names
    LEFT JOIN centred USING (feature)
    GROUP BY feature
)
SELECT feature,
       if(classes > 1 AND varies_within, ssb / (classes - 1) / (ssw / (rows_used - classes)), NULL)
           AS f_score,
       rows_used, classes
FROM sums
