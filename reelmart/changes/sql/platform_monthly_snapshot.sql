WITH months AS (
    SELECT DISTINCT date_trunc('month', changed_at) AS opening, opening + INTERVAL 1 MONTH AS closing
    FROM catalog_updates WHERE id IS NOT NULL),
presence AS (
    SELECT opening, streaming_id, platform_name,
        bool_or((available_from < opening) IS NOT FALSE AND (available_to >= opening) IS NOT FALSE) AS was_on,
        bool_or((available_from < closing) IS NOT FALSE AND (available_to >= closing) IS NOT FALSE) AS is_on
    FROM months CROSS JOIN platform_availability_history GROUP BY ALL),
scores AS (
    SELECT opening, streaming_id,
        first(rt_score ORDER BY changed_at DESC NULLS LAST, if(origin = 'updates', -row_no, row_no)) AS rt_score
    FROM months JOIN typed_catalog_records ON (changed_at < closing) IS NOT FALSE GROUP BY ALL),
states AS (
    SELECT *, count(*) FILTER (is_on) OVER (PARTITION BY opening, streaming_id) AS platforms
    FROM presence LEFT JOIN scores USING (opening, streaming_id))
SELECT opening::DATE AS month_start, platform_name, count(*) FILTER (is_on) AS titles,
    count(*) FILTER (is_on AND platforms = 1) AS exclusive_titles,
    count(*) FILTER (is_on AND NOT was_on) AS gained_titles, count(*) FILTER (was_on AND NOT is_on) AS lost_titles,
    avg(rt_score) FILTER (is_on) AS avg_rt_score
FROM months CROSS JOIN dim_platforms LEFT JOIN states USING (opening, platform_name) GROUP BY ALL
