-- The movie records with a numeric id, and their metrics. The cap comes from the file alone.
SELECT *,
    CASE WHEN roi <= 100 THEN roi END AS roi_clean,
    CASE WHEN roi > cap THEN cap ELSE roi END AS roi_capped,
    CASE WHEN roi > cap THEN 1 ELSE 0 END AS roi_outlier_flag
FROM (
    SELECT *,
        year(release_date)::INTEGER AS release_year,
        revenue - budget AS profit,
        CASE WHEN budget > 0 THEN revenue / budget END AS roi,
        CASE WHEN budget > 0 THEN vote_average / (budget / 1000000) END AS rating_per_million_budget,
        quantile_cont(CASE WHEN budget > 0 AND origin = 'movies' THEN revenue / budget END, 0.95) OVER () AS cap
    FROM movie_cells JOIN numbered_records USING (origin, row_no))
