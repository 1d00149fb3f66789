-- Daily health per sync connection (DuckDB).
SELECT connection_id, CAST(timezone('UTC', created_at) AS DATE) AS day,
    count(*) AS n_runs,
    count(*) FILTER (WHERE status = 'succeeded') AS n_succeeded,
    count(*) FILTER (WHERE status = 'failed') AS n_failed,
    CAST(count(*) FILTER (WHERE status = 'succeeded') AS DOUBLE) / count(*) AS success_rate,
    CAST(sum(COALESCE(records_emitted, 0)) AS BIGINT) AS records,
    avg((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) AS mean_duration_s
FROM sync_jobs GROUP BY 1, 2
