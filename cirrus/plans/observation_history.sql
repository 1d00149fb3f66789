-- History after applying load days in order with a per-station cursor on extraction time (DuckDB).
-- A row is admitted when its extraction time is above every extraction time of its station
-- landed on an earlier UTC day; per key the highest generation, latest load, greatest id wins.
-- Relation: current_observations_lineage (current_observations plus _raw_id, _generation_id, _loaded_at).
WITH obs AS (
    SELECT *, CAST(timezone('UTC', _loaded_at) AS DATE) AS load_day FROM current_observations_lineage
), per_batch AS (
    SELECT station_code, load_day, max(extracted_at) AS bmax FROM obs GROUP BY ALL
), seen AS (
    SELECT station_code, load_day,
        max(bmax) OVER (PARTITION BY station_code ORDER BY load_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM per_batch
), admitted AS (
    SELECT o.* FROM obs o JOIN seen s ON o.station_code IS NOT DISTINCT FROM s.station_code AND o.load_day = s.load_day
    WHERE s.seen IS NULL OR o.extracted_at > s.seen
)
SELECT station_code, date_time, extracted_at, temperature, humidity, wind_speed, sky_condition
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_code, date_time, extracted_at
                                 ORDER BY _generation_id DESC, _loaded_at DESC, _raw_id DESC) AS rn
    FROM admitted
) t
WHERE rn = 1
