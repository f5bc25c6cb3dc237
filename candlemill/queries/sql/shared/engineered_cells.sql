-- One row for each of the 18 engineered columns of each bar in `bars`. Dates count in days.
SELECT symbol, list_count(cells) = 18 AS is_complete, unnest(cells) AS value,
    unnest(['date', 'open', 'high', 'low'] || (SELECT list(feature ORDER BY k) FROM $feature_names))
        AS column_name
FROM (
    SELECT symbol, [
        date - DATE '1970-01-01', open, high, low,
        close, variation_pct, sma_5, sma_15, sma_30, ema_5, ema_15, ema_30, rsi,
        volume, vol_variation_pct, vol_variation_pct_10, day_of_week_num, month_num
    ]::DOUBLE[] AS cells
    FROM $indicators
)
