-- Each trade stands in as a bar, on a day of its own that keeps the trades' order.
WITH bars AS (
    SELECT trade_id, symbol AS series, symbol, price AS close, quantity AS volume,
        DATE '1970-01-01' + (row_number() OVER (ORDER BY traded_at, trade_id))::INT AS date
    FROM $valid_trades
)
SELECT trade_id, symbol, i - 1 AS position, close AS price, sma_30, ema_5, ema_15, ema_30, rsi
FROM $indicators
