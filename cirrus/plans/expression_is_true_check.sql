-- Daily forecast rows whose minimum exceeds the maximum; unknown passes (DuckDB). Relation: daily_forecast.
SELECT station_code, extracted_at, forecast_date, max_temp, min_temp, max_humidity, min_humidity
FROM daily_forecast WHERE (min_temp <= max_temp AND min_humidity <= max_humidity) = false
