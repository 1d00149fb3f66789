-- The raw table with every empty string turned into NULL (DuckDB).
SELECT NULLIF(_raw_id, '') AS _raw_id, _extracted_at, _loaded_at, NULLIF(_meta, '') AS _meta, _generation_id,
    NULLIF(fecha, '') AS fecha, NULLIF(temperatura_actual, '') AS temperatura_actual, NULLIF(humedad, '') AS humedad,
    NULLIF(viento, '') AS viento, NULLIF(statesky, '') AS statesky, NULLIF(proximos_dias, '') AS proximos_dias,
    NULLIF(pronostico, '') AS pronostico, NULLIF(municipio, '') AS municipio, NULLIF(temperaturas, '') AS temperaturas,
    NULLIF(precipitacion, '') AS precipitacion, NULLIF(lluvia, '') AS lluvia, NULLIF(elaborado, '') AS elaborado,
    NULLIF(title, '') AS title, NULLIF(keywords, '') AS keywords, NULLIF(metadescripcion, '') AS metadescripcion,
    NULLIF(origin, '') AS origin, NULLIF(breadcrumb, '') AS breadcrumb
FROM weather_extracts
