SELECT name AS director, movies AS movies_directed, avg_rating, avg_roi, total_profit
FROM group_performance WHERE kind = 'director' AND movies >= 5
ORDER BY avg_rating DESC NULLS LAST, name NULLS FIRST LIMIT 20
