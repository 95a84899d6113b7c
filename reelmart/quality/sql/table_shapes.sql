SELECT 'movies_read' AS table_name, count(*) AS row_count,
    (SELECT count(*)::INTEGER - 1 FROM (DESCRIBE movies_metadata)) AS column_count FROM movies_metadata
UNION ALL SELECT 'movies_with_id', count(*), 15 FROM clean_movie_rows
UNION ALL SELECT 'movies_distinct', count(DISTINCT movie_id), 15 FROM clean_movie_rows
UNION ALL SELECT 'credits_read', count(*), (SELECT count(*)::INTEGER - 1 FROM (DESCRIBE credits)) FROM credits
UNION ALL SELECT 'credits_with_id', count(*), 3 FROM numbered_records WHERE origin = 'credits'
UNION ALL SELECT 'catalog_read', count(*),
    (SELECT count(*)::INTEGER - 1 FROM (DESCRIBE streaming_movies)) FROM streaming_movies
UNION ALL SELECT 'catalog_linked', count(*), 11 FROM preprocess_catalog
