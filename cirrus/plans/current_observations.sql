-- Typed current observation of every extract (DuckDB).
SELECT
    CASE WHEN json_valid(municipio) THEN json_extract_string(municipio, '$.codigoine') END AS station_code,
    CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS date_time,
    CASE WHEN regexp_full_match(trim(temperatura_actual), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(round(TRY_CAST(trim(temperatura_actual) AS DECIMAL(38,10)), 1) AS DECIMAL(4,1)) END AS temperature,
    CASE WHEN regexp_full_match(trim(humedad), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(round(TRY_CAST(trim(humedad) AS DECIMAL(38,10)), 1) AS DECIMAL(4,1)) END AS humidity,
    CASE WHEN regexp_full_match(trim(viento), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(round(TRY_CAST(trim(viento) AS DECIMAL(38,10)), 1) AS DECIMAL(4,1)) END AS wind_speed,
    CASE WHEN json_valid(statesky) THEN json_extract_string(statesky, '$.description') END AS sky_condition,
    _extracted_at AS extracted_at
FROM weather_extracts
