WITH states AS (
    SELECT streaming_id, platform_name, NULL::TIMESTAMPTZ AS changed_at, true AS is_on FROM load_movie_platforms
    UNION ALL
    SELECT id, unnest(['Netflix', 'Hulu', 'Prime Video', 'Disney+']), changed_at,
        coalesce(unnest([netflix, hulu, prime_video, disney_plus]) = 1, false) AND is_deleted IS NOT TRUE
    FROM (
        FROM catalog_updates WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC) = 1)),
flips AS (
    FROM states
    QUALIFY is_on != lag(is_on, 1, false)
        OVER (PARTITION BY streaming_id, platform_name ORDER BY changed_at NULLS FIRST))
SELECT streaming_id, platform_name, sum(is_on::INTEGER) OVER in_time::INTEGER AS stay_no,
    changed_at AS available_from, lead(changed_at) OVER in_time AS available_to
FROM flips WINDOW in_time AS (PARTITION BY streaming_id, platform_name ORDER BY changed_at NULLS FIRST) QUALIFY is_on
