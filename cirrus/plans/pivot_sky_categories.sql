-- Observations per station and sky category of the lookup (DuckDB). Relation: current_observations.
WITH lookup AS (SELECT DISTINCT description, category FROM sky_codes)
SELECT o.station_code,
    CAST(sum(CASE WHEN l.category = 'clear' THEN 1 ELSE 0 END) AS BIGINT) AS clear,
    CAST(sum(CASE WHEN l.category = 'cloud' THEN 1 ELSE 0 END) AS BIGINT) AS cloud,
    CAST(sum(CASE WHEN l.category = 'rain' THEN 1 ELSE 0 END) AS BIGINT) AS rain,
    CAST(sum(CASE WHEN l.category = 'snow' THEN 1 ELSE 0 END) AS BIGINT) AS snow,
    CAST(sum(CASE WHEN l.category = 'storm' THEN 1 ELSE 0 END) AS BIGINT) AS storm,
    CAST(sum(CASE WHEN l.category = 'fog' THEN 1 ELSE 0 END) AS BIGINT) AS fog
FROM current_observations o LEFT JOIN lookup l ON o.sky_condition = l.description
GROUP BY o.station_code
