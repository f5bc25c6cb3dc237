SELECT symbol, date, open, high, low, close, volume, snapshot_date,
    min(snapshot_date) OVER bar AS first_seen, count(*) OVER bar AS n_files
FROM $uploaded_bars
WHERE is_current AND snapshot_date IS NOT NULL
WINDOW bar AS (PARTITION BY symbol, date)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY snapshot_date DESC, upload_id DESC)
    = 1
