SELECT platform_name, age_rating, count(age_rating) AS title_count
FROM offered_titles GROUP BY ALL HAVING title_count > 0
