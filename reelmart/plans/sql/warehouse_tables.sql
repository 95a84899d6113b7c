SELECT unnest(['fact_movies', 'fact_streaming_movies']) AS table_name
UNION ALL SELECT 'dim_' || unnest(['genres', 'collections', 'companies', 'people', 'platforms'])
UNION ALL SELECT 'bridge_movie_'
    || unnest(['genres', 'collections', 'companies', 'cast', 'directors', 'producers', 'platforms'])
