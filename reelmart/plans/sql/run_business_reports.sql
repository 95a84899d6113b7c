SELECT * FROM (
    SELECT 'actor_rolling_rating', count(*), 7 FROM actor_rolling_rating
    UNION ALL SELECT 'exclusive_vs_multi', count(*), 2 FROM exclusive_vs_multi
    UNION ALL SELECT 'franchise_running_profit', count(*), 7 FROM franchise_running_profit
    UNION ALL SELECT 'genre_performance', count(*), 5 FROM genre_performance
    UNION ALL SELECT 'genre_rank_and_share', count(*), 8 FROM genre_rank_and_share
    UNION ALL SELECT 'platform_age_mix', count(*), 3 FROM platform_age_mix
    UNION ALL SELECT 'platform_avg_score', count(*), 3 FROM platform_avg_score
    UNION ALL SELECT 'platform_catalog_size', count(*), 2 FROM platform_catalog_size
    UNION ALL SELECT 'platform_genre_mix', count(*), 3 FROM platform_genre_mix
    UNION ALL SELECT 'platform_overlap', count(*), 3 FROM platform_overlap
    UNION ALL SELECT 'platform_performance', count(*), 5 FROM platform_performance
    UNION ALL SELECT 'platform_profit_share', count(*), 3 FROM platform_profit_share
    UNION ALL SELECT 'platform_top_genres', count(*), 4 FROM platform_top_genres
    UNION ALL SELECT 'platform_top_profit', count(*), 6 FROM platform_top_profit
    UNION ALL SELECT 'platform_top_scored', count(*), 6 FROM platform_top_scored
    UNION ALL SELECT 'platform_year_trend', count(*), 5 FROM platform_year_trend
    UNION ALL SELECT 'roi_percentile', count(*), 7 FROM roi_percentile
    UNION ALL SELECT 'sequel_rating_change', count(*), 8 FROM sequel_rating_change
    UNION ALL SELECT 'studio_profit_share', count(*), 5 FROM studio_profit_share
    UNION ALL SELECT 'top_directors', count(*), 5 FROM top_directors
    UNION ALL SELECT 'top_directors_by_genre', count(*), 6 FROM top_directors_by_genre
    UNION ALL SELECT 'top_franchises', count(*), 7 FROM top_franchises
    UNION ALL SELECT 'top_lead_actors', count(*), 5 FROM top_lead_actors
    UNION ALL SELECT 'top_movies_by_decade', count(*), 7 FROM top_movies_by_decade
    UNION ALL SELECT 'top_profit_movies', count(*), 8 FROM top_profit_movies
    UNION ALL SELECT 'top_roi_movies', count(*), 7 FROM top_roi_movies
    UNION ALL SELECT 'yearly_profit_trend', count(*), 5 FROM yearly_profit_trend
    UNION ALL SELECT 'yoy_profit_growth', count(*), 5 FROM yoy_profit_growth
) AS shapes (report_name, row_count, column_count)
