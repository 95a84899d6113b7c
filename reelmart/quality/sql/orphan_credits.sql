SELECT movie_id, if(movie_id IN (82663, 122662, 249260), 'denied', 'unknown_movie') AS reason,
    count(DISTINCT row_no) AS credit_rows,
    count(DISTINCT id) FILTER (column_name = 'cast_members') AS actors,
    count(DISTINCT id) FILTER (job = 'Director') AS directors,
    count(DISTINCT id) FILTER (job = 'Producer') AS producers
FROM numbered_records LEFT JOIN nested_elements USING (origin, row_no, movie_id)
WHERE origin = 'credits' AND movie_id NOT IN (SELECT movie_id FROM load_fact_movies)
GROUP BY movie_id
