-- Stations whose known temperatures are all one value (DuckDB). Relation: current_observations.
SELECT station_code, min(temperature) AS temperature FROM current_observations
GROUP BY station_code HAVING count(DISTINCT temperature) = 1
