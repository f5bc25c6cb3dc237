WITH bars AS (
    SELECT symbol AS series, symbol, time_bucket(INTERVAL 5 MINUTE, traded_at) AS date,
        last(price ORDER BY traded_at, trade_id) AS close, sum(quantity)::BIGINT AS volume
    FROM $valid_trades
    GROUP BY ALL
)
SELECT symbol, date AS bar_start,
    close, variation_pct, sma_5, sma_15, sma_30, ema_5, ema_15, ema_30, rsi,
    volume, vol_variation_pct, vol_variation_pct_10, day_of_week_num, month_num
FROM $complete_rows
