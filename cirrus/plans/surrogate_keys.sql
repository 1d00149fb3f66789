-- Hash keys of station, UTC extraction time text and generation (DuckDB).
SELECT md5(concat_ws('-',
        COALESCE(station_code, '_dbt_utils_surrogate_key_null_'),
        COALESCE(strftime(timezone('UTC', _extracted_at), '%Y-%m-%d %H:%M:%S.%f'), '_dbt_utils_surrogate_key_null_'),
        COALESCE(CAST(_generation_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS extract_key,
    _raw_id, station_code, _extracted_at, _generation_id
FROM (SELECT *, CASE WHEN json_valid(municipio) THEN json_extract_string(municipio, '$.codigoine') END AS station_code
      FROM weather_extracts)
