-- Every raw movie record, of the file and of the feed, with its numbers and its date read.
SELECT * EXCLUDE (id, budget, revenue, runtime, vote_average, vote_count, popularity, release_date),
    CASE WHEN regexp_full_match(COLUMNS('^(id|budget|revenue|runtime|vote_.*|popularity)$'),
                                '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
         THEN nullif(nullif(try_cast(COLUMNS('^(id|budget|revenue|runtime|vote_.*|popularity)$') AS DOUBLE),
                            'inf'::DOUBLE), '-inf'::DOUBLE) END,
    CASE WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d') AND release_date NOT LIKE '0000%'
         THEN try_cast(release_date AS DATE) END AS release_date
FROM (
    SELECT 'movies' AS origin, * FROM movies_metadata
    UNION ALL BY NAME
    SELECT DISTINCT 'updates' AS origin, update_id AS row_no, * FROM movie_updates)
