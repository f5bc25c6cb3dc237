SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS position,
    date, open, high, low, close, volume
FROM $vendor_bars
QUALIFY position < 30
