-- Observations with humidity outside 0..100 or temperature outside -40..50 (DuckDB). Relation: current_observations.
SELECT station_code, extracted_at, temperature, humidity FROM current_observations
WHERE humidity < 0 OR humidity > 100 OR temperature < -40 OR temperature > 50
