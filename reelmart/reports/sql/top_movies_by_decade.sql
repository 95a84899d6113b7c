SELECT decade, row_number() OVER (PARTITION BY decade ORDER BY profit DESC, movie_id)::INTEGER AS decade_rank,
    movie_id, title, release_year, profit, vote_average
FROM report_movies WHERE is_costed AND decade IS NOT NULL QUALIFY decade_rank <= 5
