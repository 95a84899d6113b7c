SELECT movie_id, title, release_year, budget, revenue, profit, rounded_roi AS roi, vote_average
FROM report_movies WHERE profit IS NOT NULL ORDER BY profit DESC, movie_id LIMIT 20
