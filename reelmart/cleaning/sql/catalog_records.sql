-- Every catalog record, of the file and of the feed, cleaned.
SELECT origin, row_no, changed_at, received_at, is_deleted, id AS streaming_id, title, release_year,
    regexp_replace(lower(title), '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS title_key,
    coalesce(release_year, 0) AS match_year,
    CASE WHEN age = 'all' THEN 'All' WHEN age IN ('7+', '13+', '16+', '18+') THEN age END AS age_rating,
    try_cast(regexp_extract(rotten_tomatoes, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*(/|$)', 1) AS DOUBLE)
        AS rt_score,
    netflix AS on_netflix, hulu AS on_hulu, prime_video AS on_prime, disney_plus AS on_disney,
    netflix + hulu + prime_video + disney_plus AS platform_count
FROM (
    SELECT 'catalog' AS origin, * FROM streaming_movies
    UNION ALL BY NAME
    SELECT DISTINCT 'updates' AS origin, update_id AS row_no, * FROM catalog_updates)
