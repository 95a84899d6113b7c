SELECT row_no, movie_id, id AS collection_id, name AS collection_name
FROM nested_elements WHERE origin = 'movies' AND column_name = 'belongs_to_collection'
