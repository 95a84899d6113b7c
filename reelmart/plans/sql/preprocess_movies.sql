SELECT extract_name, coalesce(distinct_rows, 0) AS row_count, CASE
    WHEN extract_name = 'movie_cast' THEN 5
    WHEN extract_name IN ('movie_collections', 'bridge_movie_cast') THEN 4
    WHEN extract_name LIKE 'movie%' THEN 3
    ELSE 2 END AS column_count
FROM (
    SELECT unnest(['movie_' || kind, 'dim_' || replace(kind, 'cast', 'actors'), 'bridge_movie_' || kind])
    FROM unnest(['genres', 'collections', 'companies', 'cast', 'directors', 'producers']) AS kinds (kind)
    UNION ALL SELECT 'dim_people') AS extracts (extract_name)
LEFT JOIN (SELECT extract_name, count(*) AS distinct_rows FROM extract_rows GROUP BY ALL) USING (extract_name)
UNION ALL
SELECT 'movies_clean', count(*), 19 FROM export_clean_movies
