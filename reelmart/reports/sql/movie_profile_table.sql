SELECT movie_id, title, release_year, profit,
    lists['genres'] AS genres, lists['franchises'] AS franchises, lists['studios'] AS studios,
    lists['Director'] AS directors, lists['Producer'] AS producers, lists['leads'] AS lead_actors,
    lists['platforms'] AS platforms, coalesce(actors, 0) AS cast_size, best_rt_score
FROM report_movies
LEFT JOIN (
    SELECT movie_id, map(list(kind), list(joined)) AS lists
    FROM (
        SELECT movie_id, kind, string_agg(name, '|' ORDER BY name) AS joined
        FROM (
            SELECT movie_id, 'genres' AS kind, genre_name AS name FROM load_movie_genres
            UNION SELECT movie_id, 'franchises', collection_name FROM load_movie_collections
            UNION SELECT movie_id, 'studios', company_name FROM load_movie_companies
            UNION SELECT movie_id, job, person_name FROM load_movie_crew
            UNION SELECT movie_id, 'leads', person_name FROM lead_roles
            UNION SELECT movie_id, 'platforms', platform_name FROM load_movie_platforms)
        GROUP BY ALL)
    GROUP BY ALL) USING (movie_id)
LEFT JOIN (SELECT movie_id, count(*) AS actors FROM load_movie_cast GROUP BY ALL) USING (movie_id)
LEFT JOIN (SELECT movie_id, max(rt_score)::DOUBLE AS best_rt_score FROM load_fact_streaming GROUP BY ALL)
    USING (movie_id)
