-- Successful fetches whose station is no active registry station (DuckDB).
SELECT f.fetch_id, f.station_id FROM fetch_log f
WHERE f.http_status = 200 AND f.station_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.active AND s.station_id = f.station_id)
