WITH offered AS (
    SELECT extract_name AS table_name, coalesce(movie_id, 0) AS first_id, id AS second_id
    FROM extract_rows
    WHERE extract_name NOT LIKE 'movie%' AND extract_name NOT IN ('dim_actors', 'dim_directors', 'dim_producers')
    UNION ALL SELECT 'fact_movies', 0, movie_id FROM export_clean_movies
    UNION ALL SELECT 'fact_streaming_movies', 0, streaming_id FROM preprocess_catalog
    UNION ALL SELECT 'dim_platforms', 0, platform_id FROM dim_platforms
    UNION ALL SELECT 'bridge_movie_platforms', platform_id, linked.streaming_id
        FROM preprocess_catalog AS linked JOIN flagged_platforms USING (row_no) WHERE origin = 'catalog')
SELECT table_name, offered_rows, offered_rows - keyed AS null_key_rows, keyed - keys AS repeated_key_rows,
    if(table_name = 'fact_movies', keys - coalesce(loaded, 0), 0) AS denied_rows,
    if(table_name = 'fact_movies', 0, keys - coalesce(loaded, 0)) AS orphan_rows,
    coalesce(loaded, 0) AS loaded_rows
FROM (
    SELECT table_name, count(first_id) AS offered_rows, count(second_id) AS keyed,
        count(DISTINCT first_id || ' ' || second_id) AS keys
    FROM warehouse_tables LEFT JOIN offered USING (table_name) GROUP BY ALL)
LEFT JOIN (SELECT table_name, count(*) AS loaded FROM loaded_keys GROUP BY ALL) USING (table_name)
