-- The key and the movie of every warehouse row after both feeds.
WITH subjects (column_name, subject) AS (
    VALUES ('genres', 'genres'), ('production_companies', 'companies'), ('belongs_to_collection', 'collections')),
offers AS (
    SELECT streaming_id, platform_id FROM load_movie_platforms ANTI JOIN catalog_updates ON id = streaming_id
    UNION ALL
    SELECT streaming_id, platform_id FROM upsert_catalog_and_relink CROSS JOIN dim_platforms
    WHERE last_update_id IS NOT NULL AND [on_netflix, on_hulu, on_prime, on_disney][platform_id] = 1)
SELECT 'fact_movies' AS table_name, movie_id AS first_id, 0 AS second_id, movie_id FROM upsert_fact_movies
UNION ALL SELECT 'fact_streaming_movies', streaming_id, 0, movie_id FROM final_titles
UNION ALL FROM loaded_keys WHERE table_name IN ('dim_people', 'dim_platforms')
UNION ALL SELECT 'dim_' || subject, id, 0, NULL FROM final_names JOIN subjects USING (column_name)
UNION ALL SELECT 'bridge_movie_' || subject, movie_id, id, movie_id FROM final_links JOIN subjects USING (column_name)
UNION ALL SELECT DISTINCT 'bridge_movie_' || coalesce(lower(job) || 's', 'cast'), movie_id, id, movie_id
    FROM nested_elements SEMI JOIN upsert_fact_movies USING (movie_id)
    WHERE id IS NOT NULL AND (column_name = 'cast_members' OR job IN ('Director', 'Producer'))
UNION ALL SELECT 'bridge_movie_platforms', streaming_id, platform_id, movie_id
    FROM offers JOIN final_titles USING (streaming_id)
