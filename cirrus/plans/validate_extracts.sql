-- First failing validation test of each raw row (DuckDB).
SELECT _raw_id, station_code, _extracted_at, reason IS NULL AS valid, reason FROM (
    SELECT _raw_id, _extracted_at,
        CASE WHEN json_valid(municipio) THEN json_extract_string(municipio, '$.codigoine') END AS station_code,
        CASE
            WHEN NOT COALESCE(json_valid(municipio) AND json_type(municipio) = 'OBJECT'
                              AND json_extract_string(municipio, '$.codigoine') IS NOT NULL
                              AND json_extract_string(municipio, '$.codigoine') <> '', false) THEN 'missing_station'
            WHEN NOT COALESCE(regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(fecha, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
            WHEN (temperatura_actual IS NOT NULL AND NOT regexp_full_match(trim(temperatura_actual), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
              OR (humedad IS NOT NULL AND NOT regexp_full_match(trim(humedad), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
              OR (viento IS NOT NULL AND NOT regexp_full_match(trim(viento), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) THEN 'bad_current'
            WHEN NOT COALESCE(json_valid(proximos_dias) AND json_type(proximos_dias) = 'ARRAY', false) THEN 'bad_forecast'
            WHEN NOT COALESCE(json_valid(pronostico) AND json_type(pronostico, '$.hoy') = 'OBJECT', false) THEN 'bad_hourly'
        END AS reason
    FROM weather_extracts
)
