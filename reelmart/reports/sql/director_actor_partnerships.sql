SELECT crew.person_id AS director_id, leads.person_id AS actor_id, crew.person_name AS director,
    leads.person_name AS actor, count(*) AS movies,
    round(sum(rating_milli) // count(rating_milli) * 0.001, 2)::DOUBLE AS avg_rating,
    (sum(profit) FILTER (budget > 0))::BIGINT AS total_profit,
    min(release_year) AS first_year, max(release_year) AS last_year
FROM load_movie_crew AS crew JOIN lead_roles AS leads USING (movie_id)
WHERE job = 'Director' AND crew.person_id != leads.person_id GROUP BY ALL HAVING movies >= 3
