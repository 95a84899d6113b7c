SELECT * FROM load_movie_cast JOIN load_dim_people USING (person_id) JOIN report_movies USING (movie_id)
WHERE cast_order <= 2
