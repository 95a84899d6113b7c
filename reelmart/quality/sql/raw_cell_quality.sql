WITH cells AS (
    SELECT 'movies_metadata' AS table_name,
        unnest(['id', 'budget', 'revenue', 'runtime', 'vote_average', 'vote_count', 'popularity', 'release_date'])
            AS column_name,
        unnest([raw.id, raw.budget, raw.revenue, raw.runtime, raw.vote_average, raw.vote_count, raw.popularity,
                raw.release_date]) AS cell,
        unnest([movie_id, read.budget, read.revenue, read.runtime, read.vote_average, read.vote_count, read.popularity,
                year(read.release_date)]) IS NOT NULL AS is_valid
    FROM movies_metadata AS raw JOIN movie_cells AS read ON origin = 'movies' AND raw.row_no = read.row_no
    LEFT JOIN numbered_records AS numbered ON numbered.origin = 'movies' AND raw.row_no = numbered.row_no
    UNION ALL
    SELECT 'credits', 'id', id, row_no IN (SELECT row_no FROM numbered_records WHERE origin = 'credits') FROM credits
    UNION ALL
    SELECT if(origin = 'movies', 'movies_metadata', origin), column_name, cell,
        json_type(parsed) = if(column_name = 'belongs_to_collection', 'OBJECT', 'ARRAY')
    FROM nested_cells WHERE origin != 'updates'
    UNION ALL
    SELECT 'streaming_movies', unnest(['age', 'rotten_tomatoes']), unnest([age, rotten_tomatoes]),
        unnest([age_rating IS NOT NULL, rt_score IS NOT NULL])
    FROM streaming_movies JOIN clean_catalog_rows USING (row_no))
SELECT table_name, column_name, count(*) FILTER (coalesce(cell, '') = '') AS missing_cells,
    count(*) FILTER (is_valid) AS valid_cells, count(*) - missing_cells - valid_cells AS malformed_cells
FROM cells GROUP BY table_name, column_name
