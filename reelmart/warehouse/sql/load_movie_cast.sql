SELECT * EXCLUDE (source_row_no) FROM first_roles
