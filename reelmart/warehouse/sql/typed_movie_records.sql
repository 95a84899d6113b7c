-- Every movie record that is not denied, rounded from its written form and repaired.
SELECT * REPLACE (
    CASE WHEN budget != 0 THEN roi END AS roi,
    CASE WHEN budget != 0 THEN roi_clean END AS roi_clean,
    CASE WHEN budget != 0 THEN roi_capped END AS roi_capped,
    CASE WHEN budget != 0 THEN rating_per_million_budget END AS rating_per_million_budget)
FROM (
    SELECT origin, row_no, changed_at, is_deleted, movie_id,
        CASE WHEN trim(title, ' ') != '' THEN title END AS title,
        release_date,
        release_year::SMALLINT AS release_year,
        try_cast(round(runtime) AS INTEGER) AS runtime,
        try_cast(round(budget) AS BIGINT) AS budget,
        try_cast(round(revenue) AS BIGINT) AS revenue,
        try_cast(round(profit) AS BIGINT) AS profit,
        try_cast(round(roi, 6) AS DECIMAL(18, 6)) AS roi,
        try_cast(round(roi_clean, 6) AS DECIMAL(18, 6)) AS roi_clean,
        try_cast(round(roi_capped, 6) AS DECIMAL(18, 6)) AS roi_capped,
        roi_outlier_flag::TINYINT AS roi_outlier_flag,
        try_cast(round(vote_average, 2) AS DECIMAL(4, 2)) AS vote_average,
        try_cast(round(vote_count) AS INTEGER) AS vote_count,
        try_cast(round(popularity, 6) AS DECIMAL(14, 6)) AS popularity,
        try_cast(round(rating_per_million_budget, 6) AS DECIMAL(18, 6)) AS rating_per_million_budget,
        CASE WHEN trim(poster_path, ' ') != '' THEN poster_path END AS poster_path,
        CASE WHEN trim(overview, ' ') != '' THEN overview END AS overview,
        nullif(original_language, '') AS original_language
    FROM (
        SELECT origin, row_no, changed_at, is_deleted, movie_id, title, release_date, release_year, poster_path,
            overview, original_language,
            try_cast(COLUMNS('runtime|budget|revenue|profit|roi|vote_|popularity')::VARCHAR AS DECIMAL(38, 19))
        FROM movie_records))
WHERE movie_id NOT IN (82663, 122662, 249260)
