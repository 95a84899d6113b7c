SELECT title_key, match_year, count(DISTINCT movie_id) AS movie_count, arg_min(movie_id, movie_order) AS first_movie_id,
    count(DISTINCT row_no) AS catalog_rows
FROM match_candidates LEFT JOIN clean_catalog_rows USING (title_key, match_year)
GROUP BY ALL HAVING movie_count >= 2
