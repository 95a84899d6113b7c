SELECT DISTINCT movie_id, id AS company_id, name AS company_name
FROM nested_elements WHERE origin = 'movies' AND column_name = 'production_companies'
