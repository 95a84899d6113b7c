SELECT *, NULL::BIGINT AS last_update_id FROM load_fact_streaming ANTI JOIN catalog_updates ON id = streaming_id
UNION ALL
SELECT * EXCLUDE (origin, row_no, changed_at, is_deleted), row_no
FROM typed_catalog_records WHERE origin = 'updates'
QUALIFY row_number() OVER (PARTITION BY streaming_id ORDER BY changed_at DESC, row_no DESC) = 1
    AND is_deleted IS NOT TRUE
