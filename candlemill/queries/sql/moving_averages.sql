WITH bars AS $vendor_bars
SELECT symbol, date, sma_5, sma_15, sma_30
FROM $indicators
