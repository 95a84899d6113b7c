WITH RECURSIVE centre AS (SELECT person_id FROM load_movie_cast GROUP BY ALL ORDER BY count(*) DESC, person_id LIMIT 1),
reached (person_id, separation) USING KEY (person_id) AS (
    SELECT person_id, 0 FROM centre
    UNION ALL
    SELECT DISTINCT other.person_id, separation + 1
    FROM reached JOIN load_movie_cast USING (person_id) JOIN load_movie_cast AS other USING (movie_id)
    WHERE other.person_id NOT IN (SELECT person_id FROM recurring.reached))
SELECT DISTINCT person_id, (FROM centre) AS centre_id, separation
FROM load_movie_cast LEFT JOIN reached USING (person_id)
