WITH bars AS $vendor_bars
SELECT symbol, date, variation_pct, vol_variation_pct, vol_variation_pct_10
FROM $indicators
