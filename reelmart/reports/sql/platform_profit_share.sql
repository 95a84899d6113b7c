SELECT platform_name, total_profit,
    round(100000 * total_profit::HUGEINT // nullif(sum(total_profit) OVER (), 0) * 0.001, 2)::DOUBLE AS profit_share_pct
FROM platform_performance WHERE total_profit IS NOT NULL
