SELECT origin, row_no, changed_at, is_deleted, streaming_id, movie_id, nullif(title, '') AS title,
    try_cast(release_year AS SMALLINT) AS release_year, age_rating,
    try_cast(rt_score::VARCHAR AS DECIMAL(5, 2)) AS rt_score,
    coalesce(try_cast(COLUMNS('^on_') AS TINYINT), 0),
    match_status,
    coalesce(try_cast(platform_count AS TINYINT), 0) AS platform_count
FROM linked_catalog_records
