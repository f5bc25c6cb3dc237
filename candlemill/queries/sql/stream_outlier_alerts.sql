SELECT trade_id, symbol, traded_at, price, if(price < lower_fence, 'low', 'high') AS side,
    if(price < lower_fence, lower_fence, upper_fence) AS fence
FROM $valid_trades JOIN $iqr_fences USING (symbol)
WHERE price < lower_fence OR price > upper_fence
