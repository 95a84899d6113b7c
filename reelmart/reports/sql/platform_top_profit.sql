SELECT platform_name, row_number() OVER best_first::INTEGER AS movie_rank, movie_id, title, release_year, profit
FROM load_movie_platforms JOIN report_movies USING (movie_id) WHERE profit IS NOT NULL
WINDOW best_first AS (PARTITION BY platform_name ORDER BY profit DESC, movie_id, streaming_id)
QUALIFY movie_rank <= 5
