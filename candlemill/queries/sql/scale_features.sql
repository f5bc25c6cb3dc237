WITH bars AS $vendor_bars
SELECT symbol, date, scaled[1] AS close, scaled[2] AS variation_pct,
    scaled[3] AS sma_5, scaled[4] AS sma_15, scaled[5] AS sma_30,
    scaled[6] AS ema_5, scaled[7] AS ema_15, scaled[8] AS ema_30, scaled[9] AS rsi,
    scaled[10] AS volume, scaled[11] AS vol_variation_pct, scaled[12] AS vol_variation_pct_10,
    scaled[13] AS day_of_week_num, scaled[14] AS month_num,
    target, scaled[1] AS target_scaled
FROM $scaled_rows
