SELECT name AS platform_name, first_year AS release_year, movies AS movie_count, avg_rating, avg_roi
FROM group_performance WHERE kind = 'platform by year' AND first_year >= 1980
