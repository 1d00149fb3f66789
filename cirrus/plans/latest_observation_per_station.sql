-- Each station's most recently extracted history row (DuckDB). Relation: observation_history.
SELECT station_code, date_time, extracted_at, temperature, humidity, wind_speed, sky_condition FROM (
    SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY extracted_at DESC, date_time DESC NULLS LAST) AS rn
    FROM observation_history
) WHERE rn = 1
