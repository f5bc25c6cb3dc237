WITH bars AS $uploaded_bars,
counts AS (SELECT upload_id, count(*) AS n FROM $complete_rows GROUP BY ALL),
requests AS (SELECT DISTINCT *, requested_at::DATE AS snapshot_date FROM extract_requests)
SELECT 'extract' AS stage, request_id AS call_id, requested_at AS called_at, symbol AS subject,
    coalesce(landed.status, 404) AS status,
    CASE WHEN landed.status IS DISTINCT FROM 200 THEN 'no_data' END AS reason,
    landing_key AS output_key, coalesce(landed.n_rows, 0) AS n_rows
FROM requests LEFT JOIN $extract_to_landing AS landed USING (symbol, snapshot_date)
UNION ALL
SELECT 'clean', upload_id, modified_at, object_key, status, reason,
    CASE WHEN status = 200 THEN
        replace(replace(replace(object_key, 'landing', 'trusted'), '.csv', '.parquet'),
            'raw_', 'clean_')
    END,
    coalesce(n, 0)
FROM $checked_uploads
JOIN landing_files USING (upload_id, object_key)
LEFT JOIN counts USING (upload_id)
