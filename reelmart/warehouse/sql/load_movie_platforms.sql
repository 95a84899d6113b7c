SELECT DISTINCT streaming_id, platform_id, platform_name, movie_id
FROM flagged_platforms JOIN load_fact_streaming USING (streaming_id)
WHERE origin = 'catalog'
