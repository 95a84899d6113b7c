SELECT part AS genre_name, name AS director, movies, avg_rating, total_profit,
    rank() OVER (PARTITION BY part ORDER BY avg_rating DESC NULLS LAST)::INTEGER AS rating_rank_in_genre
FROM group_performance WHERE kind = 'director by genre' AND movies >= 3 QUALIFY rating_rank_in_genre <= 3
