-- The rows of `bars` with finite features and prices, numbered from 0, features also as a list.
SELECT *,
    row_number() OVER (PARTITION BY series ORDER BY date) - 1 AS position,
    count(*) OVER (PARTITION BY series) AS n_rows
FROM (
    SELECT *, [
        close, variation_pct, sma_5, sma_15, sma_30, ema_5, ema_15, ema_30, rsi,
        volume, vol_variation_pct, vol_variation_pct_10, day_of_week_num, month_num
    ]::DOUBLE[] AS features
    FROM $complete_rows
)
WHERE list_count([open, high, low]) = 3
    AND list_bool_and(list_transform(features, lambda value: isfinite(value)))
