SELECT * EXCLUDE (avg_rating),
    rank() OVER (ORDER BY avg_roi DESC NULLS LAST)::INTEGER AS roi_rank,
    rank() OVER (ORDER BY total_profit DESC NULLS LAST)::INTEGER AS profit_rank,
    sum(total_profit) OVER ()::BIGINT AS grand_total_profit,
    round(100000 * total_profit::HUGEINT // nullif(grand_total_profit, 0) * 0.001, 2)::DOUBLE AS profit_share_pct
FROM genre_performance
