SELECT movie_id, id AS genre_id, name AS genre_name, is_new FROM final_links WHERE column_name = 'genres'
