SELECT *,
    round(100000 * (total_profit::HUGEINT - prev_year_profit) // nullif(prev_year_profit, 0) * 0.001, 2)::DOUBLE
        AS yoy_growth_pct
FROM (
    SELECT release_year, count(*) AS movies, sum(profit)::BIGINT AS total_profit,
        lag(sum(profit)::BIGINT) OVER (ORDER BY release_year) AS prev_year_profit
    FROM report_movies WHERE is_costed AND release_year >= 1980 GROUP BY release_year)
