SELECT list_max([band FOR band IN [0, 100000, 1000000, 10000000, 100000000] IF band <= budget])::BIGINT AS band_floor,
    in_franchise, count(*) AS movies,
    count(*) FILTER (profit >= 0) AS break_even_movies,
    count(*) FILTER (roi_outlier_flag = 1) AS outlier_movies,
    sum(profit)::BIGINT AS total_profit, median(roi::DOUBLE) AS median_roi, avg(roi_capped) AS avg_roi_capped,
    avg(rating_per_million_budget) AS avg_rating_efficiency
FROM report_movies WHERE is_costed GROUP BY ALL
