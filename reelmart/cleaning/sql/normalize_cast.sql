SELECT DISTINCT movie_id, id AS person_id, name AS person_name, character_name, cast_order
FROM nested_elements WHERE column_name = 'cast_members'
