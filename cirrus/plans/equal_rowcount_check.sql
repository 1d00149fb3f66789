-- Per-station row counts of observations against the history (DuckDB). Relations: current_observations, observation_history.
WITH a AS (SELECT station_code, count(*) AS count_a FROM current_observations GROUP BY station_code),
     b AS (SELECT station_code, count(*) AS count_b FROM observation_history GROUP BY station_code)
SELECT COALESCE(a.station_code, b.station_code) AS station_code, count_a, count_b, abs(count_a - count_b) AS difference
FROM a FULL OUTER JOIN b ON a.station_code = b.station_code
