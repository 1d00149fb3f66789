-- Extract counts per registered station and day over the feed's span, 0 where none (DuckDB).
WITH raw AS (
    SELECT CASE WHEN json_valid(municipio) THEN json_extract_string(municipio, '$.codigoine') END AS code,
           CAST(timezone('UTC', _extracted_at) AS DATE) AS d, _extracted_at FROM weather_extracts
), days AS (
    SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS date_day
), counts AS (
    SELECT s.station_id, r.d AS date_day, count(*) AS n_rows, count(DISTINCT r._extracted_at) AS n_extracts
    FROM raw r JOIN stations s ON s.ine_code = r.code GROUP BY 1, 2
)
SELECT s.station_id, d.date_day, COALESCE(c.n_rows, 0) AS n_rows, COALESCE(c.n_extracts, 0) AS n_extracts
FROM stations s CROSS JOIN days d
LEFT JOIN counts c ON c.station_id = s.station_id AND c.date_day = d.date_day
