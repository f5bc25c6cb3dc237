-- The vendor's bars with null for prices that are not finite, one series per symbol.
SELECT symbol AS series, symbol, date,
    if(isfinite(open), open, NULL) AS open,
    if(isfinite(high), high, NULL) AS high,
    if(isfinite(low), low, NULL) AS low,
    if(isfinite(close), close, NULL) AS close,
    volume
FROM price_bars
