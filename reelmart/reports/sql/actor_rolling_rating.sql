SELECT person_name AS actor, row_number() OVER latest::INTEGER AS movie_number, movie_id, title, release_year,
    vote_average,
    round(sum(rating_milli) OVER latest // count(rating_milli) OVER latest * 0.001, 2)::DOUBLE AS rolling_avg_rating
FROM lead_roles WHERE budget > 0 AND person_name IS NOT NULL
WINDOW latest AS (PARTITION BY person_name ORDER BY release_year NULLS FIRST, movie_id, person_id ROWS 2 PRECEDING)
QUALIFY count(*) OVER (PARTITION BY person_name) >= 10
