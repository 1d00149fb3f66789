-- Station attribute ranges that are empty or overlap the next range (DuckDB).
SELECT station_id, valid_from, valid_to, next_valid_from,
       CASE WHEN valid_from >= upper THEN 'not_increasing' ELSE 'overlap' END AS reason
FROM (
    SELECT *, lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from, upper) AS next_valid_from
    FROM (SELECT *, COALESCE(valid_to, DATE '9999-12-31') AS upper FROM station_history)
) WHERE valid_from >= upper OR (next_valid_from IS NOT NULL AND upper > next_valid_from)
