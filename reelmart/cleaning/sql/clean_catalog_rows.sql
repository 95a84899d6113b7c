SELECT * EXCLUDE (origin, changed_at, received_at, is_deleted) FROM catalog_records WHERE origin = 'catalog'
