WITH bars AS $vendor_bars
SELECT symbol, date, delta, gain, loss, avg_gain, avg_loss, rsi
FROM $indicators
