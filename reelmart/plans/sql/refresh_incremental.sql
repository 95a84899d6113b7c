WITH differing AS (
    SELECT 'fact_movies' AS table_name, movie_id AS first_id
    FROM (SELECT * EXCLUDE (last_update_id) FROM upsert_fact_movies EXCEPT FROM load_fact_movies)
    UNION ALL SELECT 'fact_streaming_movies', streaming_id FROM (FROM final_titles EXCEPT FROM load_fact_streaming)),
compared AS (
    SELECT table_name, later.first_id::HUGEINT + later.second_id AS key_sum, later.movie_id,
        earlier.first_id IS NOT NULL AS was_there, later.first_id IS NOT NULL AS is_there,
        differing.first_id IS NOT NULL OR earlier.movie_id IS DISTINCT FROM later.movie_id AS differs
    FROM loaded_keys AS earlier FULL JOIN final_keys AS later USING (table_name, first_id, second_id)
    LEFT JOIN differing USING (table_name, first_id))
SELECT table_name, count(key_sum) AS row_count, coalesce(sum(key_sum), 0)::DECIMAL(38, 0) AS key_sum,
    coalesce(sum(movie_id), 0)::DECIMAL(38, 0) AS movie_id_sum,
    count(*) FILTER (NOT was_there) AS inserted_rows, count(*) FILTER (NOT is_there) AS deleted_rows,
    count(*) FILTER (was_there AND is_there AND differs) AS changed_rows
FROM warehouse_tables LEFT JOIN compared USING (table_name) GROUP BY table_name
