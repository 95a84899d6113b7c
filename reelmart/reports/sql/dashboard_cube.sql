SELECT grouped_by, cells.decade, genre_name, platform_name, count(*) AS movie_count,
    (sum(profit) FILTER (budget > 0))::BIGINT AS total_profit,
    avg(rating_milli) / 1000 AS avg_rating, avg(roi_clean) AS avg_roi, avg(roi_capped) AS avg_roi_capped
FROM (
    SELECT movie_id, decade, genre_name, platform_name,
        coalesce(nullif(concat_ws('+', if(grouping(decade) = 0, 'decade', NULL),
            if(grouping(genre_name) = 0, 'genre', NULL), if(grouping(platform_name) = 0, 'platform', NULL)), ''), 'all')
            AS grouped_by
    FROM report_movies LEFT JOIN load_movie_genres USING (movie_id) LEFT JOIN load_movie_platforms USING (movie_id)
    GROUP BY movie_id, CUBE (decade, genre_name, platform_name)) AS cells
JOIN report_movies USING (movie_id)
GROUP BY ALL
