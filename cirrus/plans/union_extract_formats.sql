-- Both landing formats by column name with a source column, first-seen types (DuckDB).
SELECT 'weather_extracts' AS source_relation, _raw_id, _extracted_at, _loaded_at, _meta, _generation_id, fecha,
    temperatura_actual, humedad, viento, statesky, proximos_dias, pronostico, municipio, temperaturas, precipitacion,
    lluvia, elaborado, title, keywords, metadescripcion, origin, breadcrumb,
    CAST(NULL AS VARCHAR) AS _ab_id, CAST(NULL AS TIMESTAMPTZ) AS _emitted_at
FROM weather_extracts
UNION ALL
SELECT 'weather_extracts_v1', NULL, NULL, NULL, NULL, NULL, fecha,
    CAST(temperatura_actual AS VARCHAR), CAST(humedad AS VARCHAR), viento, statesky, proximos_dias, NULL, municipio, NULL, NULL,
    NULL, NULL, title, NULL, NULL, NULL, NULL, _ab_id, _emitted_at
FROM weather_extracts_v1
