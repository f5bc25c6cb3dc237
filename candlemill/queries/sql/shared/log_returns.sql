-- Every row of `bars` with its log return and volatility.
SELECT *, if(count(log_ret) OVER w = 21, stddev_samp(log_ret) OVER w, NULL) AS volatility
FROM (
    SELECT *, lag(close) OVER (PARTITION BY series ORDER BY date) AS prev_close,
        CASE WHEN sign(close) * sign(prev_close) = 1 THEN ln(close / prev_close) END AS log_ret
    FROM bars
)
WINDOW w AS (PARTITION BY series ORDER BY date ROWS 20 PRECEDING)
