-- Sync runs whose generation is higher than the connection's previous run (DuckDB).
SELECT job_id, connection_id, created_at, previous_generation, generation_id, records_emitted FROM (
    SELECT *, lag(generation_id) OVER (PARTITION BY connection_id ORDER BY created_at, job_id) AS previous_generation
    FROM sync_jobs
) WHERE generation_id > previous_generation
