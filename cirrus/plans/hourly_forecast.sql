-- Today's hourly block, one row per temperature element; humidity and sky by position,
-- wind by its period label; gaps become 0 or 'unknown' (DuckDB).
WITH doc AS (
    SELECT
        CASE WHEN json_valid(municipio) THEN json_extract_string(municipio, '$.codigoine') END AS station_code,
        _extracted_at AS extracted_at,
        CASE WHEN json_valid(pronostico) THEN json_extract(pronostico, '$.hoy') END AS blk
    FROM weather_extracts
), arrays AS (
    SELECT station_code, extracted_at,
        json_extract_string(blk, '$."@attributes".fecha') AS forecast_date,
        CASE WHEN json_type(blk, '$.temperatura') = 'ARRAY' THEN json_extract_string(blk, '$.temperatura[*]') END AS temps,
        CASE WHEN json_type(blk, '$.humedad_relativa') = 'ARRAY' THEN json_extract_string(blk, '$.humedad_relativa[*]') END AS hums,
        CASE WHEN json_type(blk, '$.estado_cielo_descripcion') = 'ARRAY' THEN json_extract_string(blk, '$.estado_cielo_descripcion[*]') END AS skies,
        CASE WHEN json_type(blk, '$.viento') = 'ARRAY' THEN json_extract(blk, '$.viento[*]') END AS winds
    FROM doc
), elements AS (
    SELECT *, generate_subscripts(temps, 1) - 1 AS position, unnest(temps) AS temp_text FROM arrays
), placed AS (
    SELECT *, CAST(position AS INTEGER) AS hour_index, position AS sky_index FROM elements
), matched AS (
    SELECT *,
        CASE WHEN sky_index >= 0 THEN skies[sky_index + 1] END AS sky,
        hums[position + 1] AS hum_text,
        list_filter(winds, lambda w: TRY_CAST(json_extract_string(w, '$."@attributes".periodo') AS DECIMAL(38,10)) = hour_index)[1] AS wind
    FROM placed
)
SELECT
    station_code, extracted_at, forecast_date, hour_index,
    CASE WHEN hour_index IN (0, 6, 12, 18) THEN lpad(CAST(hour_index AS VARCHAR), 2, '0') || ':00'
         ELSE CAST(hour_index AS VARCHAR) || ':00' END AS time_of_day,
    COALESCE(CASE WHEN regexp_full_match(trim(temp_text), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                  THEN TRY_CAST(round(TRY_CAST(trim(temp_text) AS DECIMAL(38,10)), 1) AS DECIMAL(4,1)) END, CAST(0 AS DECIMAL(4,1))) AS temperature,
    COALESCE(CASE WHEN regexp_full_match(trim(hum_text), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                  THEN TRY_CAST(round(TRY_CAST(trim(hum_text) AS DECIMAL(38,10)), 1) AS DECIMAL(4,1)) END, CAST(0 AS DECIMAL(4,1))) AS humidity,
    COALESCE(sky, 'unknown') AS sky_condition,
    COALESCE(json_extract_string(wind, '$.direccion'), 'unknown') AS wind_direction,
    COALESCE(CASE WHEN regexp_full_match(trim(json_extract_string(wind, '$.velocidad')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                  THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(wind, '$.velocidad')) AS DECIMAL(38,10)), 0) AS DECIMAL(18,0)) END,
             CAST(0 AS DECIMAL(18,0))) AS wind_speed
FROM matched
