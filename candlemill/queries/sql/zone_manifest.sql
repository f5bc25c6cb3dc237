SELECT symbol, snapshot_date, landing_key,
    replace(replace(replace(landing_key, 'landing', 'trusted'), '.csv', '.parquet'),
        'raw_', 'clean_') AS trusted_key,
    count(*) OVER (PARTITION BY landing_key) AS n_sharing
FROM (
    SELECT DISTINCT symbol, requested_at::DATE AS snapshot_date,
        'landing/' || strftime(requested_at, '%d-%m-%Y') || '/raw_' || replace(symbol, '.SA', '')
            || '.csv' AS landing_key
    FROM extract_requests
    WHERE symbol IS NOT NULL
)
