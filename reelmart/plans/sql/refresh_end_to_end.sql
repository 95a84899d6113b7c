SELECT table_name, count(first_id) AS row_count,
    coalesce(sum(first_id) + sum(second_id), 0)::DECIMAL(38, 0) AS key_sum,
    if(table_name LIKE 'dim%', NULL, count(DISTINCT movie_id)) AS movie_count
FROM warehouse_tables LEFT JOIN loaded_keys USING (table_name) GROUP BY table_name
