-- Rows, non-NULL and distinct values per observation column (DuckDB). Relation: current_observations.
SELECT 'station_code' AS "column", count(*) AS n_rows, count(station_code) AS n_non_null, count(DISTINCT station_code) AS n_distinct FROM current_observations
UNION ALL SELECT 'date_time', count(*), count(date_time), count(DISTINCT date_time) FROM current_observations
UNION ALL SELECT 'temperature', count(*), count(temperature), count(DISTINCT temperature) FROM current_observations
UNION ALL SELECT 'humidity', count(*), count(humidity), count(DISTINCT humidity) FROM current_observations
UNION ALL SELECT 'wind_speed', count(*), count(wind_speed), count(DISTINCT wind_speed) FROM current_observations
UNION ALL SELECT 'sky_condition', count(*), count(sky_condition), count(DISTINCT sky_condition) FROM current_observations
UNION ALL SELECT 'extracted_at', count(*), count(extracted_at), count(DISTINCT extracted_at) FROM current_observations
