SELECT a.platform_name AS platform_a, b.platform_name AS platform_b,
    count(*) FILTER (a.platform_id IN ids AND b.platform_id IN ids) AS shared_titles,
    count(*) FILTER (a.platform_id IN ids) - shared_titles AS only_a,
    count(*) FILTER (b.platform_id IN ids) - shared_titles AS only_b,
    shared_titles / nullif(shared_titles + only_a + only_b, 0) AS jaccard
FROM dim_platforms AS a
JOIN dim_platforms AS b ON a.platform_id < b.platform_id
LEFT JOIN (SELECT list(platform_id) AS ids FROM load_movie_platforms GROUP BY streaming_id) ON true
GROUP BY platform_a, platform_b
