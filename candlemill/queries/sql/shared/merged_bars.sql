-- The vendor's bars after all updates, each with the version that holds.
SELECT symbol AS series, symbol, date,
    if(isfinite(open), open, NULL) AS open,
    if(isfinite(high), high, NULL) AS high,
    if(isfinite(low), low, NULL) AS low,
    if(isfinite(close), close, NULL) AS close,
    volume,
    CASE WHEN update_id IS NULL THEN 'kept'
        WHEN bool_or(update_id IS NULL) OVER (PARTITION BY symbol, date) THEN 'updated'
        ELSE 'inserted' END AS action,
    update_id, published_at
FROM (FROM price_bars UNION ALL BY NAME FROM bar_updates)
QUALIFY row_number() OVER (
    PARTITION BY symbol, date ORDER BY published_at DESC NULLS LAST, update_id DESC
) = 1
