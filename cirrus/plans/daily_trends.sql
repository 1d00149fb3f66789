-- Previous summary day's metrics and day-to-day changes per station (DuckDB). Relation: daily_summary.
SELECT
    station_code, date, avg_max_temp, avg_min_temp, avg_precipitation_prob, max_uv_index, weather_conditions,
    lag(avg_max_temp) OVER w AS prev_avg_max_temp,
    lag(avg_min_temp) OVER w AS prev_avg_min_temp,
    lag(avg_precipitation_prob) OVER w AS prev_avg_precipitation_prob,
    lag(max_uv_index) OVER w AS prev_max_uv_index,
    avg_max_temp - lag(avg_max_temp) OVER w AS delta_max_temp,
    avg_min_temp - lag(avg_min_temp) OVER w AS delta_min_temp,
    avg_precipitation_prob - lag(avg_precipitation_prob) OVER w AS delta_precipitation_prob,
    CAST(max_uv_index - lag(max_uv_index) OVER w AS DECIMAL(20,1)) AS delta_uv_index
FROM daily_summary
WINDOW w AS (PARTITION BY station_code ORDER BY date)
