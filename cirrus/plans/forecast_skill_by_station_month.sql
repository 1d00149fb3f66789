-- Bias and mean absolute error per station, lead time and forecast month (DuckDB). Relation: forecast_pairs.
SELECT station_code, lead_days, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_pairs,
    CAST(sum(max_temp - observed_max) AS DOUBLE) / count(*) AS bias,
    CAST(sum(abs(max_temp - observed_max)) AS DOUBLE) / count(*) AS mae
FROM forecast_pairs GROUP BY 1, 2, 3
