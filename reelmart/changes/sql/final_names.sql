-- The genres, studios and franchises after the movie feed. Initial names come first and so stay.
SELECT column_name, id, nullif(first(name ORDER BY row_no NULLS FIRST, place), '') AS name
FROM (
    FROM first_names
    UNION ALL BY NAME
    SELECT column_name, id, name, row_no, place
    FROM nested_elements JOIN last_movie_changes USING (origin, row_no, movie_id)
    WHERE is_deleted IS NOT TRUE AND id IS NOT NULL AND (column_name != 'belongs_to_collection' OR name IS NOT NULL))
GROUP BY ALL
