-- Range, total and ratio with NULL as zero and NULL on a zero divisor (DuckDB). Relation: daily_forecast.
SELECT station_code, extracted_at, forecast_date,
    CAST(COALESCE(max_temp, 0) - COALESCE(min_temp, 0) AS DECIMAL(5,1)) AS temp_range,
    CAST(COALESCE(max_humidity, 0) + COALESCE(min_humidity, 0) AS DECIMAL(5,1)) AS humidity_total,
    CASE WHEN uv_index = 0 THEN NULL ELSE CAST(precipitation_probability AS DOUBLE) / CAST(uv_index AS DOUBLE) END AS rain_per_uv
FROM daily_forecast
