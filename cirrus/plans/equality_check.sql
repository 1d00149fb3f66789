-- Registry rows against open history ranges, distinct rows on one side only (DuckDB).
WITH a AS (SELECT station_id, name, population, altitude_m FROM stations),
     b AS (SELECT station_id, name, population, altitude_m FROM station_history WHERE valid_to IS NULL)
SELECT 'a' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b' AS side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
