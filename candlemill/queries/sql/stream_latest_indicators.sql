WITH bars AS $merged_bars
SELECT symbol, i AS n_bars, date,
    close, variation_pct, sma_5, sma_15, sma_30, ema_5, ema_15, ema_30, rsi,
    volume, vol_variation_pct, vol_variation_pct_10, day_of_week_num, month_num
FROM $indicators
QUALIFY i = max(i) OVER (PARTITION BY symbol)
