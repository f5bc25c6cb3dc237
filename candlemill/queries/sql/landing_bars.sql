SELECT object_key, symbol, snapshot_date, date, open, high, low, close, volume
FROM $uploaded_bars
WHERE is_current
