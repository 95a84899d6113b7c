SELECT DISTINCT movie_id, job, person_id, people.person_name
FROM normalize_crew JOIN load_fact_movies USING (movie_id) JOIN load_dim_people AS people USING (person_id)
