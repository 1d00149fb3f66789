-- Daily forecast rows whose sky is blank after trimming spaces (DuckDB). Relation: daily_forecast.
SELECT station_code, extracted_at, forecast_date, sky_condition FROM daily_forecast WHERE trim(sky_condition) = ''
