-- Sync-run statuses outside the accepted list (DuckDB).
SELECT status AS value_field, count(*) AS n_records FROM sync_jobs
WHERE status IS NOT NULL AND status NOT IN ('succeeded', 'failed', 'cancelled', 'running')
GROUP BY status
