-- Change of each station's forecast for a date between consecutive extracts (DuckDB). Relation: daily_forecast.
SELECT station_code, forecast_date, extracted_at, max_temp, min_temp,
    lag(max_temp) OVER w AS prev_max_temp, lag(min_temp) OVER w AS prev_min_temp,
    max_temp - lag(max_temp) OVER w AS revision_max, min_temp - lag(min_temp) OVER w AS revision_min
FROM daily_forecast
WINDOW w AS (PARTITION BY station_code, forecast_date ORDER BY extracted_at)
