SELECT collection_name, row_number() OVER sequels::INTEGER AS sequel_no, movie_id, title, release_year, vote_average,
    lag(vote_average) OVER sequels AS prev_rating,
    (rating_milli - lag(rating_milli) OVER sequels) / 1000 AS rating_change_vs_previous
FROM load_movie_collections JOIN report_movies USING (movie_id)
WINDOW sequels AS (PARTITION BY collection_name ORDER BY release_year NULLS FIRST, title NULLS FIRST, movie_id)
