WITH uploads AS (
    SELECT object_key, count(*) AS n, max(modified_at) AS last_upload_at
    FROM landing_files
    WHERE starts_with(object_key, 'landing/') AND ends_with(object_key, '.csv')
    GROUP BY ALL
),
notices AS (
    SELECT object_key, count(*) AS n, max(sent_at) AS last_notice_at
    FROM $arrival_log
    WHERE triggers
    GROUP BY ALL
)
SELECT object_key, coalesce(uploads.n, 0) AS n_uploads, coalesce(notices.n, 0) AS n_notices,
    last_upload_at, last_notice_at,
    CASE WHEN n_uploads = 0 THEN 'missing' WHEN n_notices = 0 THEN 'unannounced'
        WHEN last_notice_at < last_upload_at THEN 'stale' ELSE 'ok' END AS state
FROM uploads FULL JOIN notices USING (object_key)
