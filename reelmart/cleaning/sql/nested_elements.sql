-- One row per list element or franchise record, with the fields that have the wanted type.
SELECT origin, row_no, column_name, movie_id, place,
    CASE WHEN regexp_full_match((element -> '$.id')::VARCHAR, '-?\d+|"\d+"')
         THEN try_cast(element ->> '$.id' AS BIGINT) END AS id,
    CASE WHEN regexp_full_match((element -> '$.order')::VARCHAR, '-?\d+|"\d+"')
         THEN try_cast(element ->> '$.order' AS INTEGER) END AS cast_order,
    CASE WHEN json_type(element, '$.name') = 'VARCHAR' THEN element ->> '$.name' END AS name,
    CASE WHEN json_type(element, '$.character') = 'VARCHAR' THEN element ->> '$.character' END AS character_name,
    CASE WHEN column_name = 'crew_members' THEN element ->> '$.job' END AS job
FROM (
    SELECT origin, row_no, column_name, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM (
        SELECT *, CASE WHEN column_name != 'belongs_to_collection' THEN json_extract(parsed, '$[*]')
                       WHEN json_type(parsed) = 'OBJECT' THEN [parsed] END AS elements
        FROM nested_cells))
JOIN numbered_records USING (origin, row_no)
WHERE json_type(element) != 'NULL'
