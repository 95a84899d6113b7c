SELECT * FROM typed_movie_records WHERE origin = 'updates'
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, row_no DESC) = 1
