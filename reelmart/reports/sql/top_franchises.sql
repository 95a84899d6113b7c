SELECT name AS collection_name, movies AS movies_in_franchise, total_profit, avg_roi, avg_rating,
    first_year AS first_movie, last_year AS last_movie
FROM group_performance WHERE kind = 'franchise' AND movies >= 2 ORDER BY total_profit DESC, name NULLS FIRST LIMIT 20
