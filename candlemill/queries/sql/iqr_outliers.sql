SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS position, close,
    CASE WHEN close < lower_fence THEN 'low' WHEN close > upper_fence THEN 'high' END AS side
FROM $vendor_bars JOIN $iqr_fences USING (symbol)
QUALIFY side IS NOT NULL
