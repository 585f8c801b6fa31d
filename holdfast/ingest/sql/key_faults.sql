SELECT file_id, row_count, null_keys, duplicate_keys FROM validate_exports WHERE row_count > 0
