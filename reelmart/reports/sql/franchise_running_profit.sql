SELECT collection_name, row_number() OVER so_far::INTEGER AS movie_number_in_franchise, movie_id, title, release_year,
    profit, sum(profit) OVER so_far::BIGINT AS running_franchise_profit
FROM load_movie_collections JOIN report_movies USING (movie_id)
WINDOW so_far AS (PARTITION BY collection_name ORDER BY release_year NULLS FIRST, movie_id)
