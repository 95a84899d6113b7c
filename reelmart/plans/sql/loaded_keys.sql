-- The key and the movie of every warehouse row.
SELECT 'fact_movies' AS table_name, movie_id AS first_id, 0 AS second_id, movie_id FROM load_fact_movies
UNION ALL SELECT 'fact_streaming_movies', streaming_id, 0, movie_id FROM load_fact_streaming
UNION ALL SELECT 'dim_genres', id, 0, NULL FROM first_names WHERE column_name = 'genres'
UNION ALL SELECT 'dim_collections', id, 0, NULL FROM first_names WHERE column_name = 'belongs_to_collection'
UNION ALL SELECT 'dim_companies', id, 0, NULL FROM first_names WHERE column_name = 'production_companies'
UNION ALL SELECT 'dim_people', person_id, 0, NULL FROM load_dim_people
UNION ALL SELECT 'dim_platforms', platform_id, 0, NULL FROM dim_platforms
UNION ALL SELECT 'bridge_movie_genres', movie_id, genre_id, movie_id FROM load_movie_genres
UNION ALL SELECT 'bridge_movie_collections', movie_id, collection_id, movie_id FROM load_movie_collections
UNION ALL SELECT 'bridge_movie_companies', movie_id, company_id, movie_id FROM load_movie_companies
UNION ALL SELECT 'bridge_movie_cast', movie_id, person_id, movie_id FROM load_movie_cast
UNION ALL SELECT 'bridge_movie_' || lower(job) || 's', movie_id, person_id, movie_id FROM load_movie_crew
UNION ALL SELECT 'bridge_movie_platforms', streaming_id, platform_id, movie_id FROM load_movie_platforms
