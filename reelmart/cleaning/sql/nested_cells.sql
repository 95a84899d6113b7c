-- Every nested cell, rewritten token by token from a Python literal to JSON; null if that is invalid.
SELECT origin, row_no, column_name, cell, CASE WHEN json_valid(rewritten) THEN rewritten::JSON END AS parsed
FROM (
    SELECT *, array_to_string([
        CASE WHEN token = 'None' THEN 'null'
             WHEN token IN ('True', 'False') THEN lower(token)
             WHEN token IN ('null', 'true', 'false', 'NaN') THEN '?'
             WHEN length(token) > 1 AND token[1] IN ('''', '"') THEN '"' || array_to_string([
                 CASE piece WHEN '\''' THEN '''' WHEN '"' THEN '\"' WHEN '\x' THEN '\u00' ELSE piece END
                 FOR piece IN regexp_extract_all(token[2:-2], '\\.|"|[^\\"]+')], '') || '"'
             ELSE token END
        FOR token IN regexp_extract_all(cell, '(?s)''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"|\w+|.')], '') AS rewritten
    FROM (
        SELECT 'movies' AS origin, row_no, 'genres' AS column_name, genres AS cell FROM movies_metadata
        UNION ALL SELECT 'movies', row_no, 'production_companies', production_companies FROM movies_metadata
        UNION ALL SELECT 'movies', row_no, 'belongs_to_collection', belongs_to_collection FROM movies_metadata
        UNION ALL SELECT 'credits', row_no, 'cast_members', cast_members FROM credits
        UNION ALL SELECT 'credits', row_no, 'crew_members', crew_members FROM credits
        UNION ALL SELECT DISTINCT 'updates', update_id, 'genres', genres FROM movie_updates
        UNION ALL SELECT DISTINCT 'updates', update_id, 'production_companies', production_companies FROM movie_updates
        UNION ALL SELECT DISTINCT 'updates', update_id, 'belongs_to_collection', belongs_to_collection
            FROM movie_updates))
