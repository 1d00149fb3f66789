-- Repeated (station, observation date, extraction time) tuples (DuckDB). Relation: current_observations.
SELECT station_code, date_time, extracted_at, count(*) AS n_records FROM current_observations
GROUP BY ALL HAVING count(*) > 1
