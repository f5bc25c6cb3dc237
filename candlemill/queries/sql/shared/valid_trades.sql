-- Each trade with a finite, positive price and a positive quantity, once.
SELECT DISTINCT * FROM trades WHERE isfinite(price) AND price > 0 AND quantity > 0
