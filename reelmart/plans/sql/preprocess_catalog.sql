SELECT row_no, streaming_id, movie_id, title, release_year, age_rating, rt_score,
    on_netflix, on_hulu, on_prime, on_disney, platform_count
FROM clean_catalog_rows LEFT JOIN match_candidates USING (title_key, match_year)
