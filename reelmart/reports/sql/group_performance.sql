-- The shared figures for every kind of group that a report compares.
SELECT kind, name, part, count(*) AS links, count(DISTINCT movie_id) AS movies,
    round(sum(rating_milli) // count(rating_milli) * 0.001, 2)::DOUBLE AS avg_rating,
    round(sum(roi_micro) // (1000 * count(roi_micro)) * 0.001, 2)::DOUBLE AS avg_roi,
    sum(profit)::BIGINT AS total_profit, min(release_year) AS first_year, max(release_year) AS last_year
FROM (
    SELECT 'year' AS kind, NULL AS name, release_year::VARCHAR AS part, movie_id FROM report_movies
    UNION ALL SELECT 'genre', genre_name, NULL, movie_id FROM load_movie_genres
    UNION ALL SELECT 'franchise', collection_name, NULL, movie_id FROM load_movie_collections
    UNION ALL SELECT 'actor', person_name, NULL, movie_id FROM lead_roles
    UNION ALL SELECT lower(job), person_name, NULL, movie_id FROM load_movie_crew
    UNION ALL SELECT 'director by genre', person_name, genre_name, movie_id
        FROM load_movie_crew JOIN load_movie_genres USING (movie_id) WHERE job = 'Director'
    UNION ALL SELECT 'platform', platform_name, NULL, movie_id FROM load_movie_platforms
    UNION ALL SELECT 'platform by year', platform_name, release_year::VARCHAR, movie_id
        FROM load_movie_platforms JOIN report_movies USING (movie_id))
JOIN report_movies USING (movie_id)
WHERE CASE WHEN kind LIKE 'platform%' THEN true WHEN kind IN ('year', 'genre') THEN budget > 0 ELSE is_costed END
GROUP BY ALL
