-- Host, path and two parameters of each request URL by plain text rules (DuckDB).
WITH s AS (
    SELECT fetch_id, url,
        replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', '') AS host_text,
        replace(replace(url, 'http://', ''), 'https://', '') AS path_text
    FROM fetch_log
), c AS (
    SELECT *, CASE WHEN strpos(path_text, '/') > 0 THEN strpos(path_text, '/') ELSE strpos(path_text, '?') - 1 END AS cut FROM s
)
SELECT fetch_id, url,
    split_part(split_part(host_text, '/', 1), '?', 1) AS host,
    split_part(CASE WHEN cut < 0 THEN path_text ELSE right(path_text, length(path_text) - cut) END, '?', 1) AS path,
    NULLIF(split_part(split_part(url, 'id=', 2), '&', 1), '') AS param_id,
    NULLIF(split_part(split_part(url, 'lang=', 2), '&', 1), '') AS param_lang
FROM c
