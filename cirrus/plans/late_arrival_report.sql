-- Per UTC landing day: rows, rows over a day late, replays, longest delay in whole seconds (DuckDB).
SELECT CAST(timezone('UTC', _loaded_at) AS DATE) AS load_date,
    count(*) AS n_rows,
    count(*) FILTER (WHERE epoch_us(_loaded_at) - epoch_us(_extracted_at) > 86400000000) AS n_late,
    count(*) - count(DISTINCT _raw_id) AS n_replays,
    CAST(trunc(max(epoch_us(_loaded_at) - epoch_us(_extracted_at)) / 1000000.0) AS BIGINT) AS max_delay_s
FROM weather_extracts GROUP BY 1
