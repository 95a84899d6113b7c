SELECT *, round(100000 * title_count // sum(title_count) OVER () * 0.001, 2)::DOUBLE AS pct_of_catalog
FROM (
    SELECT platform_count::INTEGER AS platform_count, count(streaming_id) AS title_count
    FROM load_fact_streaming GROUP BY ALL)
