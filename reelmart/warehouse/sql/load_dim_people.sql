SELECT id AS person_id, nullif(first(name ORDER BY job NULLS FIRST, row_no, place), '') AS person_name
FROM nested_elements
WHERE id IS NOT NULL AND (column_name = 'cast_members' OR job IN ('Director', 'Producer'))
GROUP BY id
