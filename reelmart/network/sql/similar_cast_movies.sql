WITH casts AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM load_movie_cast QUALIFY size >= 3)
SELECT a.movie_id AS movie_id_a, b.movie_id AS movie_id_b, count(*) AS shared_actors,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM casts AS a JOIN casts AS b ON a.person_id = b.person_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id, a.size, b.size HAVING jaccard >= 0.5
