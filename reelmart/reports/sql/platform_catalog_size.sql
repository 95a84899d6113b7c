SELECT platform_name, count(streaming_id) AS title_count FROM offered_titles GROUP BY ALL
