SELECT symbol, traded_at::DATE AS date,
    first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY traded_at, trade_id) AS close,
    sum(quantity)::BIGINT AS volume, count(*) AS n_trades
FROM $valid_trades
GROUP BY ALL
