SELECT platform_name, row_number() OVER best_first::INTEGER AS platform_rank, streaming_id, title,
    release_year::INTEGER AS release_year, rt_score::DOUBLE AS rt_score
FROM offered_titles WHERE rt_score IS NOT NULL
WINDOW best_first AS (
    PARTITION BY platform_name ORDER BY rt_score DESC, release_year DESC NULLS LAST, title NULLS FIRST, streaming_id)
QUALIFY platform_rank <= 10
