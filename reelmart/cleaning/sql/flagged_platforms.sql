-- Each catalog record once for every platform whose flag is 1.
SELECT origin, row_no, streaming_id, platform_id, platform_name
FROM (
    SELECT *, unnest([1, 2, 3, 4]) AS flag_no, unnest([on_netflix, on_hulu, on_prime, on_disney]) AS flag
    FROM catalog_records)
JOIN dim_platforms ON flag_no = platform_id
WHERE flag = 1
