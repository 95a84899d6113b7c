SELECT movie_id, nullif(title, '') AS title, release_date, release_year, runtime, budget, revenue, profit, roi,
    roi_clean, roi_capped, roi_outlier_flag, vote_average, vote_count, popularity, rating_per_million_budget,
    nullif(poster_path, '') AS poster_path, nullif(overview, '') AS overview,
    nullif(original_language, '') AS original_language
FROM movie_records WHERE origin = 'movies'
QUALIFY row_no = min(row_no) OVER (PARTITION BY movie_id)
