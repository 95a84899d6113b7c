SELECT row_no, movie_id, profit, roi, roi_clean, roi_capped, roi_outlier_flag, rating_per_million_budget
FROM movie_records WHERE origin = 'movies'
