-- Stations whose newest extract is older than 2025-06-29 00:00 UTC (DuckDB).
SELECT station_code, max(_extracted_at) AS most_recent FROM (
    SELECT CASE WHEN json_valid(municipio) THEN json_extract_string(municipio, '$.codigoine') END AS station_code, _extracted_at
    FROM weather_extracts
) WHERE station_code IS NOT NULL
GROUP BY station_code HAVING max(_extracted_at) < TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 2 DAY
