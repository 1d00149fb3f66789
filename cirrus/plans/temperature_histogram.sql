-- Temperature buckets of width 5 over -10..40 with under- and overflow (DuckDB). Relation: current_observations.
SELECT CAST(CASE WHEN temperature IS NULL THEN NULL WHEN temperature < -10 THEN 0 WHEN temperature >= 40 THEN 11
                 ELSE floor((temperature + 10) / 5) + 1 END AS BIGINT) AS bucket, count(*) AS n
FROM current_observations GROUP BY 1
