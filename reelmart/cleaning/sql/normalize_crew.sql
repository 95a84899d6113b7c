SELECT DISTINCT movie_id, job, id AS person_id, name AS person_name
FROM nested_elements WHERE job IN ('Director', 'Producer')
