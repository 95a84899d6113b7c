SELECT movie_id, count(*) AS records, min(row_no) AS kept_row_no, concat_ws('|',
    if(count(DISTINCT [raw.title]) > 1, 'title', NULL),
    if(count(DISTINCT [raw.genres]) > 1, 'genres', NULL),
    if(count(DISTINCT [raw.belongs_to_collection]) > 1, 'belongs_to_collection', NULL),
    if(count(DISTINCT [typed.budget]) > 1, 'budget', NULL),
    if(count(DISTINCT [typed.revenue]) > 1, 'revenue', NULL),
    if(count(DISTINCT [typed.release_date]) > 1, 'release_date', NULL),
    if(count(DISTINCT [typed.runtime]) > 1, 'runtime', NULL),
    if(count(DISTINCT [typed.vote_average]) > 1, 'vote_average', NULL),
    if(count(DISTINCT [typed.vote_count]) > 1, 'vote_count', NULL),
    if(count(DISTINCT [typed.popularity]) > 1, 'popularity', NULL),
    if(count(DISTINCT [raw.poster_path]) > 1, 'poster_path', NULL),
    if(count(DISTINCT [raw.overview]) > 1, 'overview', NULL),
    if(count(DISTINCT [raw.production_companies]) > 1, 'production_companies', NULL),
    if(count(DISTINCT [raw.original_language]) > 1, 'original_language', NULL)) AS conflicts
FROM movie_records AS typed JOIN movies_metadata AS raw USING (row_no)
WHERE origin = 'movies' GROUP BY movie_id HAVING conflicts != ''
