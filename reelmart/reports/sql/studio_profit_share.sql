SELECT *, round(100000 * studio_profit::HUGEINT // nullif(total_year_profit, 0) * 0.001, 2)::DOUBLE AS profit_share_pct
FROM (
    SELECT release_year, company_name, sum(profit)::BIGINT AS studio_profit,
        sum(sum(profit)) OVER (PARTITION BY release_year)::BIGINT AS total_year_profit
    FROM load_movie_companies JOIN report_movies USING (movie_id)
    WHERE is_costed AND release_year >= 1980 GROUP BY release_year, company_name)
WHERE profit_share_pct > 1
