-- Stations whose share of known humidity lies outside [0.95, 1] (DuckDB). Relation: current_observations.
SELECT station_code, CAST(count(humidity) AS DOUBLE) / count(*) AS proportion FROM current_observations
GROUP BY station_code HAVING CAST(count(humidity) AS DOUBLE) / count(*) < 0.95 OR CAST(count(humidity) AS DOUBLE) / count(*) > 1
