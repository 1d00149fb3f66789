-- Flattened six-day forecast with rain/UV neighbour means and forward-filled sky (DuckDB).
-- One window over each station's rows, ordered by forecast date, extraction time, position.
WITH days AS (
    SELECT
        CASE WHEN json_valid(municipio) THEN json_extract_string(municipio, '$.codigoine') END AS station_code,
        _extracted_at AS extracted_at,
        _raw_id,
        generate_subscripts(json_extract(proximos_dias, '$[*]'), 1) - 1 AS position,
        unnest(json_extract(proximos_dias, '$[*]')) AS day
    FROM weather_extracts
    WHERE json_valid(proximos_dias) AND json_type(proximos_dias) = 'ARRAY'
), typed AS (
    SELECT
        station_code, extracted_at, _raw_id, position,
        json_extract_string(day, '$."@attributes".fecha') AS forecast_date,
        CASE WHEN regexp_full_match(trim(json_extract_string(day, '$.temperatura.maxima')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(day, '$.temperatura.maxima')) AS DECIMAL(38,10)), 1) AS DECIMAL(4,1)) END AS max_temp,
        CASE WHEN regexp_full_match(trim(json_extract_string(day, '$.temperatura.minima')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(day, '$.temperatura.minima')) AS DECIMAL(38,10)), 1) AS DECIMAL(4,1)) END AS min_temp,
        CASE WHEN regexp_full_match(trim(json_extract_string(day, '$.humedad_relativa.maxima')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(day, '$.humedad_relativa.maxima')) AS DECIMAL(38,10)), 1) AS DECIMAL(4,1)) END AS max_humidity,
        CASE WHEN regexp_full_match(trim(json_extract_string(day, '$.humedad_relativa.minima')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(day, '$.humedad_relativa.minima')) AS DECIMAL(38,10)), 1) AS DECIMAL(4,1)) END AS min_humidity,
        CASE WHEN json_type(day, '$.prob_precipitacion') = 'ARRAY'
              AND regexp_full_match(trim(json_extract_string(day, '$.prob_precipitacion[0]')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(day, '$.prob_precipitacion[0]')) AS DECIMAL(38,10)), 1) AS DECIMAL(19,1)) END AS p,
        CASE WHEN json_type(day, '$.estado_cielo_descripcion') = 'ARRAY'
             THEN json_extract_string(day, '$.estado_cielo_descripcion[0]') END AS sky,
        CASE WHEN regexp_full_match(trim(json_extract_string(day, '$.uv_max')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(day, '$.uv_max')) AS DECIMAL(38,10)), 1) AS DECIMAL(19,1)) END AS uv
    FROM days
), neighbours AS (
    SELECT *,
        lag(p IGNORE NULLS) OVER w AS prev_p, lead(p IGNORE NULLS) OVER w AS next_p,
        lag(uv IGNORE NULLS) OVER w AS prev_uv, lead(uv IGNORE NULLS) OVER w AS next_uv,
        lag(sky IGNORE NULLS) OVER w AS prev_sky
    FROM typed
    WINDOW w AS (PARTITION BY station_code ORDER BY forecast_date ASC NULLS FIRST, extracted_at, position, _raw_id)
)
SELECT
    station_code, extracted_at, forecast_date, max_temp, min_temp, max_humidity, min_humidity,
    COALESCE(CAST(p AS DECIMAL(19,1)), CAST((prev_p + next_p) / 2 AS DECIMAL(19,1)), CAST(0 AS DECIMAL(19,1))) AS precipitation_probability,
    COALESCE(sky, prev_sky) AS sky_condition,
    COALESCE(CAST(uv AS DECIMAL(19,1)), CAST((prev_uv + next_uv) / 2 AS DECIMAL(19,1)), CAST(0 AS DECIMAL(19,1))) AS uv_index
FROM neighbours
