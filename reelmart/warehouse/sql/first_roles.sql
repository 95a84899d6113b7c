SELECT movie_id, id AS person_id, nullif(character_name, '') AS character_name, cast_order, row_no AS source_row_no
FROM nested_elements JOIN load_fact_movies USING (movie_id)
WHERE column_name = 'cast_members' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id, id ORDER BY row_no, place) = 1
