WITH bars AS $vendor_bars
SELECT symbol, date, ema_5, ema_15, ema_30
FROM $indicators
