WITH bars AS (
    FROM $uploaded_bars
    WHERE upload_id IN (
        SELECT max(upload_id) FROM $checked_uploads WHERE status = 200 GROUP BY object_key
    )
)
SELECT object_key, upload_id, symbol, snapshot_date, date,
    close, variation_pct, sma_5, sma_15, sma_30, ema_5, ema_15, ema_30, rsi,
    volume, vol_variation_pct, vol_variation_pct_10, day_of_week_num, month_num
FROM $complete_rows
