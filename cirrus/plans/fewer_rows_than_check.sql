-- Per station present on both sides, the summary's excess rows over the forecast (DuckDB). Relations: daily_summary, daily_forecast.
WITH a AS (SELECT station_code, count(*) AS count_a FROM daily_summary GROUP BY station_code),
     b AS (SELECT station_code, count(*) AS count_b FROM daily_forecast GROUP BY station_code)
SELECT a.station_code, count_a, count_b,
       CASE WHEN count_a > count_b THEN count_a - count_b WHEN count_a = count_b THEN 1 ELSE 0 END AS failures
FROM a JOIN b ON a.station_code = b.station_code
