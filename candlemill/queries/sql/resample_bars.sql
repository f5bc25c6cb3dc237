WITH bars AS (
    SELECT period || symbol AS series, symbol, period, date_trunc(period, day)::DATE AS date,
        first(open ORDER BY day) FILTER (open IS NOT NULL) AS open,
        max(high) AS high, min(low) AS low,
        last(close ORDER BY day) FILTER (close IS NOT NULL) AS close,
        sum(volume)::BIGINT AS volume, count(*) AS n_bars
    FROM (SELECT * RENAME (date AS day), unnest(['week', 'month']) AS period FROM $vendor_bars)
    GROUP BY ALL
)
SELECT symbol, period, date AS period_start, open, high, low, close, volume, n_bars, variation_pct
FROM $indicators
