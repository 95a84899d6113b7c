SELECT row_no, title, release_year FROM preprocess_catalog WHERE movie_id IS NULL ORDER BY row_no LIMIT 10
