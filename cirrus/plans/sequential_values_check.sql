-- Forecast days not one day after the extract's previous forecast day (DuckDB). Relation: daily_forecast.
SELECT station_code, extracted_at, forecast_date, previous_date FROM (
    SELECT station_code, extracted_at, d AS forecast_date,
        lag(d) OVER w AS previous_date, row_number() OVER w AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(forecast_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         THEN CAST(try_strptime(forecast_date, '%Y-%m-%d') AS DATE) END AS d FROM daily_forecast)
    WINDOW w AS (PARTITION BY station_code, extracted_at ORDER BY d ASC NULLS LAST)
) WHERE rn > 1 AND (forecast_date IS DISTINCT FROM previous_date + 1 OR previous_date IS NULL OR forecast_date IS NULL)
