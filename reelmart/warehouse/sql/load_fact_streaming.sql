SELECT * EXCLUDE (origin, row_no, changed_at, is_deleted)
FROM typed_catalog_records WHERE origin = 'catalog'
QUALIFY row_no = min(row_no) OVER (PARTITION BY streaming_id)
