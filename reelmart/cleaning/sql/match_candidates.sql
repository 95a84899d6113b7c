SELECT row_no AS movie_order, movie_id, coalesce(release_year, 0) AS match_year,
    regexp_replace(lower(title), '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS title_key
FROM clean_movie_rows
QUALIFY row_no = min(row_no) OVER (PARTITION BY movie_id) AND title_key != ''
