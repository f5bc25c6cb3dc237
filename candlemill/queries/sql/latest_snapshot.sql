SELECT symbol, snapshot_date, date, open, high, low, close, volume
FROM $uploaded_bars
WHERE is_current AND snapshot_date IS NOT NULL
QUALIFY rank() OVER (PARTITION BY symbol ORDER BY snapshot_date DESC, upload_id DESC) = 1
