-- (station id, row count) pairs found in only one of request log and registry (DuckDB).
WITH a AS (SELECT station_id AS value, count(*) AS n FROM fetch_log WHERE station_id IS NOT NULL GROUP BY 1),
     b AS (SELECT station_id AS value, count(*) AS n FROM stations WHERE station_id IS NOT NULL GROUP BY 1)
SELECT 'a' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b' AS side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
