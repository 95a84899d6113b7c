SELECT table_name, column_name, count(id) AS row_count, coalesce(sum(id), 0)::DECIMAL(38, 0) AS id_sum
FROM (
    SELECT 'fact_movies' AS table_name,
        unnest(['release_year', 'original_language', 'profit', 'roi_clean']) AS column_name,
        if(unnest([release_year BETWEEN 1990 AND 1999, original_language = 'fr', profit >= 100000000, roi_clean >= 10]),
           movie_id, NULL) AS id
    FROM load_fact_movies
    UNION ALL
    SELECT 'fact_streaming_movies', unnest(['release_year', 'match_status', 'movie_id']),
        if(unnest([release_year >= 2020, match_status = 'unmatched', movie_id = min(movie_id) OVER ()]),
           streaming_id, NULL)
    FROM load_fact_streaming)
GROUP BY ALL
