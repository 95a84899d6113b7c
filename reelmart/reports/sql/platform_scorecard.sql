SELECT platform_name, count(streaming_id) AS titles, count(*) FILTER (is_exclusive) AS exclusive_titles,
    count(movie_id) AS matched_titles,
    100 * titles / (SELECT nullif(count(*), 0) FROM load_fact_streaming) AS coverage_pct,
    median(rt_score::DOUBLE) AS median_rt_score,
    median(rt_score::DOUBLE) FILTER (is_exclusive) AS exclusive_median_rt_score,
    coalesce(any_value(carried), 0) AS franchises
FROM dim_platforms
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY streaming_id) = 1 AS is_exclusive FROM offered_titles)
    USING (platform_name)
LEFT JOIN (
    SELECT platform_name, count(DISTINCT collection_id) AS carried
    FROM offered_titles JOIN load_movie_collections USING (movie_id) GROUP BY ALL) USING (platform_name)
GROUP BY platform_name
