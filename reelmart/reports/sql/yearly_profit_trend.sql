SELECT first_year AS release_year, movies AS movies_released, total_profit, avg_roi, avg_rating
FROM group_performance WHERE kind = 'year' AND first_year >= 1980
