SELECT *, dense_rank() OVER largest_first::INTEGER AS genre_rank
FROM platform_genre_mix
WINDOW largest_first AS (PARTITION BY platform_name ORDER BY movie_count DESC) QUALIFY genre_rank <= 3
