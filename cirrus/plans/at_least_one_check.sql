-- Stations without a non-NULL temperature; one NULL row with 0 for an empty input (DuckDB). Relation: current_observations.
SELECT station_code, count(*) AS n_rows FROM current_observations GROUP BY station_code HAVING count(temperature) = 0
UNION ALL
SELECT NULL, 0 WHERE (SELECT count(*) FROM current_observations) = 0
