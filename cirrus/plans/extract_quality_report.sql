-- Row checks over the raw table with warn / error status by share of failing rows (DuckDB).
WITH counts AS (
    SELECT 'fecha_not_null' AS "check", count(*) FILTER (WHERE fecha IS NULL) AS failures FROM weather_extracts
    UNION ALL SELECT 'current_not_empty', count(*) FILTER (WHERE trim(temperatura_actual) = '' OR trim(humedad) = '' OR trim(viento) = '') FROM weather_extracts
    UNION ALL SELECT 'forecast_parses', count(*) FILTER (WHERE NOT COALESCE(json_valid(proximos_dias) AND json_type(proximos_dias) = 'ARRAY'
                                                         AND json_array_length(proximos_dias) = 6, false)) FROM weather_extracts
    UNION ALL SELECT 'hourly_present', count(*) FILTER (WHERE pronostico IS NULL) FROM weather_extracts
    UNION ALL SELECT 'raw_id_unique', COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM weather_extracts GROUP BY _raw_id HAVING count(*) > 1)
), total AS (SELECT count(*) AS n FROM weather_extracts)
SELECT "check", CAST(failures AS BIGINT) AS failures,
    CASE WHEN failures > 0.01 * (SELECT n FROM total) THEN 'error' WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status
FROM counts
