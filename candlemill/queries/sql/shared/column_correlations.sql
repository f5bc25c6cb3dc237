-- The Pearson matrix of each symbol in `bars`, every pair on the rows that have both values.
WITH cells AS (
    SELECT symbol, date,
        unnest(['open', 'high', 'low', 'close', 'volume', 'log_ret', 'volatility']) AS name,
        unnest([open, high, low, close, volume, log_ret, volatility]) AS value
    FROM $log_returns
)
SELECT symbol, a.name AS col_a, b.name AS col_b, count(a.value + b.value) AS n,
    CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
        AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
        THEN corr(a.value, b.value) END AS corr
FROM cells AS a JOIN cells AS b USING (symbol, date)
GROUP BY ALL
