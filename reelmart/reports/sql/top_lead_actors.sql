SELECT name AS actor, movies, avg_rating, avg_roi, total_profit
FROM group_performance WHERE kind = 'actor' AND movies >= 5
ORDER BY avg_rating DESC NULLS LAST, name NULLS FIRST LIMIT 20
