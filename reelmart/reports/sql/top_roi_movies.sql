SELECT movie_id, title, release_year, budget, revenue, rounded_roi AS roi, vote_average
FROM report_movies WHERE budget >= 100000 AND roi_micro IS NOT NULL ORDER BY roi_micro DESC, movie_id LIMIT 20
