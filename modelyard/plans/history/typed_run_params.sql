-- Two run parameters as an integer and a timestamp, with flags for unreadable text.
WITH texts AS (
    SELECT run_id, trim(params['n_estimators'], ' ') AS trees,
           trim(params['data_cutoff'], ' ') AS cutoff
    FROM training_runs
)
SELECT run_id,
       if(regexp_full_match(trees, '[+-]?[0-9]+'), try_cast(trees AS BIGINT), NULL) AS n_estimators,
       if(regexp_full_match(cutoff, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'),
          try_cast(cutoff AS TIMESTAMP), NULL) AS data_cutoff,
       trees IS NOT NULL AND n_estimators IS NULL AS bad_n_estimators,
       cutoff IS NOT NULL AND data_cutoff IS NULL AS bad_data_cutoff
FROM texts
