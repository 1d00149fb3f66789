-- Fetch ids logged more than once (DuckDB).
SELECT fetch_id, count(*) AS n_records FROM fetch_log WHERE fetch_id IS NOT NULL GROUP BY fetch_id HAVING count(*) > 1
