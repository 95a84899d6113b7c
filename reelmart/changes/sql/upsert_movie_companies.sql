SELECT if(column_name = 'production_companies', 'company', 'collection') AS link_type, movie_id,
    id AS linked_id, name AS linked_name, is_new
FROM final_links WHERE column_name != 'genres'
