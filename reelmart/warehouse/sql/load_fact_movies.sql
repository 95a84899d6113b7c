SELECT * EXCLUDE (origin, row_no, changed_at, is_deleted)
FROM typed_movie_records WHERE origin = 'movies'
QUALIFY row_no = min(row_no) OVER (PARTITION BY movie_id)
