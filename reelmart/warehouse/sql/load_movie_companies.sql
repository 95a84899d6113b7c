SELECT DISTINCT movie_id, company_id, name AS company_name
FROM normalize_companies
JOIN load_fact_movies USING (movie_id)
JOIN first_names ON column_name = 'production_companies' AND id = company_id
