-- Forbidden HTTP statuses present in the request log (DuckDB).
SELECT DISTINCT http_status AS value_field FROM fetch_log WHERE http_status IN (404, 500)
