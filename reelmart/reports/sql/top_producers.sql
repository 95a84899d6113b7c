SELECT name AS producer, movies AS movies_produced, avg_rating, avg_roi, total_profit
FROM group_performance WHERE kind = 'producer' AND movies >= 5 ORDER BY total_profit DESC, name NULLS FIRST LIMIT 20
