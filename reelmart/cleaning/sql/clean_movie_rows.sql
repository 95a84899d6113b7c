SELECT row_no, movie_id, title, release_date, release_year, budget, revenue, runtime, vote_average, vote_count,
    popularity, original_language
FROM movie_records WHERE origin = 'movies'
