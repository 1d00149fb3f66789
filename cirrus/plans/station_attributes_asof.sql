-- Each observation with the station attributes valid on its date (DuckDB). Relation: current_observations.
WITH o AS (
    SELECT o.*, s.station_id, CAST(o.date_time AS DATE) AS d, row_number() OVER () AS rid
    FROM current_observations o LEFT JOIN stations s ON s.ine_code = o.station_code
), best AS (
    SELECT rid, name, population, altitude_m FROM (
        SELECT o.rid, h.name, h.population, h.altitude_m,
            row_number() OVER (PARTITION BY o.rid ORDER BY h.valid_from DESC, h.population DESC NULLS LAST, h.name ASC) AS rn
        FROM o JOIN station_history h ON h.station_id = o.station_id
            AND h.valid_from <= o.d AND (h.valid_to IS NULL OR o.d < h.valid_to)
    ) WHERE rn = 1
)
SELECT o.station_code, o.extracted_at, o.date_time, o.station_id, b.name, b.population, b.altitude_m
FROM o LEFT JOIN best b USING (rid)
