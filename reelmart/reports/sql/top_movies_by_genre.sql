SELECT genre_name, row_number() OVER (PARTITION BY genre_name ORDER BY profit DESC, movie_id)::INTEGER AS genre_rank,
    movie_id, title, release_year, profit, vote_average
FROM (SELECT DISTINCT movie_id, genre_name FROM load_movie_genres) JOIN report_movies USING (movie_id)
WHERE is_costed QUALIFY genre_rank <= 5
