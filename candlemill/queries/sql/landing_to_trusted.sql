WITH bars AS (FROM $uploaded_bars WHERE is_current)
SELECT object_key,
    replace(replace(replace(object_key, 'landing', 'trusted'), '.csv', '.parquet'),
        'raw_', 'clean_') AS trusted_key,
    symbol, snapshot_date, date,
    close, variation_pct, sma_5, sma_15, sma_30, ema_5, ema_15, ema_30, rsi,
    volume, vol_variation_pct, vol_variation_pct_10, day_of_week_num, month_num
FROM $complete_rows
