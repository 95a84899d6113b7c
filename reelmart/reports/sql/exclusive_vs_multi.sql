SELECT if(platform_count = 1, 'Exclusive', 'Multi-platform') AS availability_type, count(streaming_id) AS title_count
FROM load_fact_streaming GROUP BY ALL
