WITH bars AS $vendor_bars
SELECT symbol, date, prev_close, log_ret, volatility
FROM $log_returns
