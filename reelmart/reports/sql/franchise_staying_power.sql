SELECT * REPLACE (
    if(abs(rating_slope) < 1e-12, 0, rating_slope) AS rating_slope,
    if(abs(profit_slope) < 1e-12, 0, profit_slope) AS profit_slope)
FROM (
    SELECT collection_name, count(*) AS instalments,
        count(*) FILTER (rating_change_vs_previous < 0) AS rating_drops,
        count(*) FILTER (rating_change_vs_previous > 0) AS rating_rises,
        first(movie.vote_average ORDER BY sequel_no) AS first_rating,
        last(movie.vote_average ORDER BY sequel_no) AS last_rating,
        nullif(regr_slope(movie.vote_average, sequel_no), 'NaN') AS rating_slope,
        nullif(regr_slope(profit, sequel_no) FILTER (is_costed), 'NaN') AS profit_slope
    FROM sequel_rating_change JOIN report_movies AS movie USING (movie_id)
    GROUP BY ALL HAVING instalments >= 3)
