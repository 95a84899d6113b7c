SELECT name AS platform_name, links AS matched_titles, avg_rating, avg_roi, total_profit
FROM group_performance WHERE kind = 'platform'
