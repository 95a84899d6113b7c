SELECT DISTINCT movie_id, genre_id, name AS genre_name
FROM normalize_genres
JOIN load_fact_movies USING (movie_id)
JOIN first_names ON column_name = 'genres' AND id = genre_id
