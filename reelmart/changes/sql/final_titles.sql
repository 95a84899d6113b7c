-- The catalog facts after both feeds, each linked to the earliest of the final movies with its title and year.
WITH movie_keys AS (
    SELECT movie_id, coalesce(release_year, 0) AS match_year,
        regexp_replace(lower(title), '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS title_key
    FROM (
        SELECT movie_id, title, release_year FROM upsert_fact_movies
        UNION ALL
        SELECT movie_id, title, release_year FROM export_clean_movies ANTI JOIN load_fact_movies USING (movie_id))),
earliest AS (
    SELECT title_key, match_year, first(movie_id ORDER BY row_no NULLS LAST, movie_id) AS linked
    FROM movie_keys LEFT JOIN (SELECT movie_id, row_no FROM clean_movie_rows) USING (movie_id)
    WHERE title_key != '' GROUP BY ALL),
title_keys AS (
    SELECT DISTINCT ON (streaming_id) streaming_id, title_key, match_year
    FROM catalog_records ORDER BY streaming_id, changed_at DESC NULLS LAST, if(origin = 'updates', -row_no, row_no))
SELECT titles.* EXCLUDE (last_update_id)
    REPLACE (linked AS movie_id, if(linked IS NULL, 'unmatched', 'matched') AS match_status)
FROM upsert_catalog_and_relink AS titles JOIN title_keys USING (streaming_id)
LEFT JOIN (FROM earliest SEMI JOIN upsert_fact_movies ON movie_id = linked) USING (title_key, match_year)
