SELECT platform_name, genre_name, count(DISTINCT movie_id) AS movie_count
FROM load_movie_platforms JOIN load_movie_genres USING (movie_id) GROUP BY ALL
