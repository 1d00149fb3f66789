-- One row per observation and required column that is NULL in it (DuckDB). Relation: current_observations.
SELECT station_code, extracted_at, column_name AS "column" FROM (
    SELECT station_code, extracted_at, 'date_time' AS column_name FROM current_observations WHERE date_time IS NULL
    UNION ALL SELECT station_code, extracted_at, 'temperature' FROM current_observations WHERE temperature IS NULL
    UNION ALL SELECT station_code, extracted_at, 'humidity' FROM current_observations WHERE humidity IS NULL
    UNION ALL SELECT station_code, extracted_at, 'wind_speed' FROM current_observations WHERE wind_speed IS NULL
    UNION ALL SELECT station_code, extracted_at, 'sky_condition' FROM current_observations WHERE sky_condition IS NULL
    UNION ALL SELECT station_code, extracted_at, 'extracted_at' FROM current_observations WHERE extracted_at IS NULL
)
