-- Distinct sky conditions by frequency with rank; 'unknown' for an empty input (DuckDB). Relation: current_observations.
SELECT value, n, CAST(row_number() OVER (ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT sky_condition AS value, count(*) AS n FROM current_observations GROUP BY 1)
UNION ALL
SELECT 'unknown', 0, 1 WHERE (SELECT count(*) FROM current_observations) = 0
