SELECT count(*) AS total_rows, count(movie_id) AS matched_rows, total_rows - matched_rows AS unmatched_rows,
    round_even(1000 * matched_rows / nullif(total_rows, 0), 0) / 10 AS match_pct,
    count(rt_score) AS with_score, count(age_rating) AS with_age_rating,
    count(*) FILTER (platform_count = 1) AS on_one_platform,
    count(*) FILTER (platform_count >= 2) AS on_several_platforms,
    coalesce(sum(on_netflix), 0)::BIGINT AS netflix_total, coalesce(sum(on_hulu), 0)::BIGINT AS hulu_total,
    coalesce(sum(on_prime), 0)::BIGINT AS prime_total, coalesce(sum(on_disney), 0)::BIGINT AS disney_total
FROM preprocess_catalog
