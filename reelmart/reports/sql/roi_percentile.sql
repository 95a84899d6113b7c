SELECT movie_id, title, release_year, budget, rounded_roi AS roi, vote_average,
    round(10000 * (rank() OVER (ORDER BY roi_micro) - 1) // greatest(count(*) OVER () - 1, 1) * 0.01, 1)::DOUBLE
        AS roi_percentile
FROM report_movies WHERE budget >= 1000000 AND roi_micro IS NOT NULL ORDER BY roi_micro DESC, movie_id LIMIT 30
