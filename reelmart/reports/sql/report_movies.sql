-- The movie facts with rating and return as whole thousandths and millionths. Integer division then
-- gives a mean cut off after three decimals, and rounding that to two is exact.
SELECT * REPLACE (release_year::INTEGER AS release_year, vote_average::DOUBLE AS vote_average),
    (vote_average * 1000)::BIGINT AS rating_milli,
    (roi_clean::DECIMAL(30, 6) * 1000000)::BIGINT AS roi_micro,
    round(roi_clean, 2)::DOUBLE AS rounded_roi,
    (release_year // 10 * 10) || 's' AS decade,
    budget > 0 AND profit IS NOT NULL AS is_costed,
    movie_id IN (SELECT movie_id FROM load_movie_collections) AS in_franchise
FROM load_fact_movies
