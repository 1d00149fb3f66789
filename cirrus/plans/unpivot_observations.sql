-- Observations from wide to long, values as text (DuckDB). Relation: current_observations.
SELECT station_code, extracted_at, 'temperature' AS field_name, CAST(temperature AS VARCHAR) AS value FROM current_observations
UNION ALL SELECT station_code, extracted_at, 'humidity', CAST(humidity AS VARCHAR) FROM current_observations
UNION ALL SELECT station_code, extracted_at, 'wind_speed', CAST(wind_speed AS VARCHAR) FROM current_observations
