SELECT name AS genre_name, movies AS movie_count, avg_rating, avg_roi, total_profit
FROM group_performance WHERE kind = 'genre'
