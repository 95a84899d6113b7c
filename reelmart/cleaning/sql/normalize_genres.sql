SELECT DISTINCT movie_id, id AS genre_id, name AS genre_name
FROM nested_elements WHERE origin = 'movies' AND column_name = 'genres'
