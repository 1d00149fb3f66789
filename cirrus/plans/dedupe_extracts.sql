-- One raw row per station and extraction time: highest generation, latest load, greatest id (DuckDB).
SELECT station_code, _raw_id, _extracted_at, _loaded_at, _meta, _generation_id, fecha, temperatura_actual, humedad, viento,
    statesky, proximos_dias, pronostico, municipio, temperaturas, precipitacion, lluvia, elaborado, title, keywords,
    metadescripcion, origin, breadcrumb
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_code, _extracted_at
                                 ORDER BY _generation_id DESC, _loaded_at DESC, _raw_id DESC) AS rn
    FROM (SELECT *, CASE WHEN json_valid(municipio) THEN json_extract_string(municipio, '$.codigoine') END AS station_code
          FROM weather_extracts)
    WHERE station_code IS NOT NULL
) WHERE rn = 1
