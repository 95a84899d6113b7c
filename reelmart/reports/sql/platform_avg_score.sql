SELECT platform_name, count(rt_score) AS titles,
    round(sum(rt_score * 1000)::HUGEINT // titles * 0.001, 2)::DOUBLE AS avg_rt_score
FROM offered_titles GROUP BY platform_name HAVING titles > 0
