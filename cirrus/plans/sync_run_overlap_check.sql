-- Sync runs lacking a bound, inverted, or overlapping the next run of the connection (DuckDB).
SELECT job_id, connection_id, started_at, ended_at, 'null_bound' AS reason FROM sync_jobs
WHERE started_at IS NULL OR ended_at IS NULL
UNION ALL
SELECT job_id, connection_id, started_at, ended_at,
       CASE WHEN started_at >= ended_at THEN 'not_increasing' ELSE 'overlap' END
FROM (
    SELECT *, lead(started_at) OVER (PARTITION BY connection_id ORDER BY started_at, ended_at, job_id) AS next_start
    FROM sync_jobs WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
) WHERE started_at >= ended_at OR (next_start IS NOT NULL AND ended_at > next_start)
