-- The movie id of every raw record whose id is a number that fits 64 bits.
SELECT * FROM (
    SELECT origin, row_no, CASE
        WHEN regexp_full_match(id, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN try_cast(trunc(try_cast(id AS DECIMAL(38, 18))) AS BIGINT) END AS movie_id
    FROM (
        SELECT 'movies' AS origin, row_no, id FROM movies_metadata
        UNION SELECT 'credits', row_no, id FROM credits
        UNION SELECT 'updates', update_id, id FROM movie_updates))
WHERE movie_id IS NOT NULL
