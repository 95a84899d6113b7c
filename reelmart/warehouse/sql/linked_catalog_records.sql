-- Every catalog record with an id, linked to the earliest matching movie unless that one is denied.
SELECT * EXCLUDE (winner), CASE WHEN winner NOT IN (82663, 122662, 249260) THEN winner END AS movie_id,
    if(movie_id IS NULL, 'unmatched', 'matched') AS match_status
FROM catalog_records
LEFT JOIN (SELECT title_key, match_year, arg_min(movie_id, movie_order) AS winner FROM match_candidates GROUP BY ALL)
    USING (title_key, match_year)
WHERE streaming_id IS NOT NULL
