-- Raw columns except the page-text ones, in table order (DuckDB).
SELECT _raw_id, _extracted_at, _loaded_at, _meta, _generation_id, fecha, temperatura_actual, humedad, viento, statesky,
    proximos_dias, pronostico, municipio, temperaturas, precipitacion, lluvia, elaborado, origin
FROM weather_extracts
