SELECT DISTINCT movie_id, collection_id, name AS collection_name
FROM normalize_collections
JOIN load_fact_movies USING (movie_id)
JOIN first_names ON column_name = 'belongs_to_collection' AND id = collection_id
