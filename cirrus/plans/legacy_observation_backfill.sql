-- Typed observations from both landing formats, tagged by source (DuckDB). Relation: current_observations.
SELECT 'current' AS source, station_code, date_time, temperature, humidity, wind_speed, sky_condition, extracted_at
FROM current_observations
UNION ALL
SELECT 'v1',
    CASE WHEN json_valid(municipio) THEN json_extract_string(municipio, '$.codigoine') END,
    CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) AS TIMESTAMP) END,
    TRY_CAST(round(TRY_CAST(temperatura_actual AS DECIMAL(38,10)), 1) AS DECIMAL(4,1)),
    TRY_CAST(round(TRY_CAST(humedad AS DECIMAL(38,10)), 1) AS DECIMAL(4,1)),
    CASE WHEN regexp_full_match(trim(viento), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(round(TRY_CAST(trim(viento) AS DECIMAL(38,10)), 1) AS DECIMAL(4,1)) END,
    CASE WHEN json_valid(statesky) THEN json_extract_string(statesky, '$.description') END,
    _emitted_at
FROM weather_extracts_v1
