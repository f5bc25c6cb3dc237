SELECT object_key, upload_id, status, reason, n_rows, n_bad FROM $checked_uploads WHERE is_current
