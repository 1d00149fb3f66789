-- Successful fetches against distinct landed extraction times per station and UTC day (DuckDB).
WITH f AS (
    SELECT station_id, CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS n_fetches
    FROM fetch_log WHERE http_status = 200 GROUP BY 1, 2
), e AS (
    SELECT s.station_id, CAST(timezone('UTC', r._extracted_at) AS DATE) AS day, count(DISTINCT r._extracted_at) AS n_extracts
    FROM weather_extracts r JOIN stations s ON s.ine_code = json_extract_string(r.municipio, '$.codigoine')
    GROUP BY 1, 2
)
SELECT COALESCE(f.station_id, e.station_id) AS station_id, COALESCE(f.day, e.day) AS day,
    COALESCE(n_fetches, 0) AS n_fetches, COALESCE(n_extracts, 0) AS n_extracts,
    COALESCE(n_fetches, 0) - COALESCE(n_extracts, 0) AS gap
FROM f FULL OUTER JOIN e ON f.station_id = e.station_id AND f.day = e.day
