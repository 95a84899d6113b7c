SELECT *, NULL::BIGINT AS last_update_id FROM load_fact_movies ANTI JOIN last_movie_changes USING (movie_id)
UNION ALL
SELECT * EXCLUDE (origin, row_no, changed_at, is_deleted), row_no FROM last_movie_changes WHERE is_deleted IS NOT TRUE
