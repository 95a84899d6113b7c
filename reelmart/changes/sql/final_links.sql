-- The links of movies to genres, studios and franchises after the movie feed.
WITH initial AS (
    SELECT 'genres' AS column_name, movie_id, genre_id AS id FROM load_movie_genres
    UNION ALL SELECT 'production_companies', movie_id, company_id FROM load_movie_companies
    UNION ALL SELECT 'belongs_to_collection', movie_id, collection_id FROM load_movie_collections),
links AS (
    FROM initial ANTI JOIN last_movie_changes USING (movie_id)
    UNION
    SELECT column_name, movie_id, id FROM nested_elements JOIN last_movie_changes USING (origin, row_no, movie_id)
    WHERE is_deleted IS NOT TRUE)
SELECT column_name, movie_id, id, name, initial.movie_id IS NULL AS is_new
FROM links JOIN final_names USING (column_name, id) LEFT JOIN initial USING (column_name, movie_id, id)
