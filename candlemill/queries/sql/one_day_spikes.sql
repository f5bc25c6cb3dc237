WITH bars AS $vendor_bars,
fenced AS (
    SELECT *, lead(log_ret) OVER (PARTITION BY symbol ORDER BY date) AS next_log_ret,
        quantile_cont(log_ret, 0.25) OVER (PARTITION BY symbol) AS q1,
        quantile_cont(log_ret, 0.75) OVER (PARTITION BY symbol) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM $log_returns
)
SELECT symbol, date, close, log_ret, next_log_ret,
    CASE WHEN log_ret > upper_fence AND next_log_ret < lower_fence THEN 'up'
        WHEN log_ret < lower_fence AND next_log_ret > upper_fence THEN 'down' END AS direction
FROM fenced
WHERE direction IS NOT NULL
