-- The distinct rows of each dimension and bridge extract of the movie side, and of the details behind them.
WITH mentions AS (
    SELECT *, CASE column_name
        WHEN 'genres' THEN 'genres' WHEN 'production_companies' THEN 'companies' WHEN 'cast_members' THEN 'cast'
        WHEN 'belongs_to_collection' THEN 'collections' ELSE lower(job) || 's' END AS kind
    FROM nested_elements
    WHERE origin != 'updates' AND (column_name != 'crew_members' OR job IN ('Director', 'Producer'))),
roles AS (SELECT *, if(kind = 'cast', json_array(character_name, cast_order), NULL) AS role FROM mentions)
SELECT 'movie_' || kind AS extract_name, movie_id, id, name, role, if(kind = 'collections', row_no, NULL) AS row_no
FROM roles
UNION
SELECT 'dim_' || if(kind = 'cast', 'actors', kind), NULL, id, name, NULL, NULL
FROM roles WHERE kind != 'collections' OR (id IS NOT NULL AND name IS NOT NULL)
UNION
SELECT 'dim_people', NULL, id, name, NULL, NULL FROM roles WHERE origin = 'credits'
UNION
SELECT 'bridge_movie_' || kind, movie_id, id, NULL, role, NULL FROM roles WHERE kind != 'collections' OR id IS NOT NULL
