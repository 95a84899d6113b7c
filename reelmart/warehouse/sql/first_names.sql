-- The name of each genre, studio and franchise at its first appearance.
SELECT column_name, id, nullif(first(name ORDER BY row_no, place), '') AS name
FROM nested_elements
WHERE origin = 'movies' AND id IS NOT NULL AND (column_name != 'belongs_to_collection' OR name IS NOT NULL)
GROUP BY ALL
