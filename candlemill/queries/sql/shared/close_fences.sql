-- The quartiles, fences and number of outliers of each symbol's close in `bars`.
SELECT symbol, count(close) AS n,
    quantile_cont(close, 0.25) AS q1, quantile_cont(close, 0.75) AS q3, q3 - q1 AS iqr,
    q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence,
    count(*) FILTER (close < a - 1.5 * (b - a) OR close > b + 1.5 * (b - a)) AS n_outliers
FROM (
    SELECT *, quantile_cont(close, 0.25) OVER w AS a, quantile_cont(close, 0.75) OVER w AS b
    FROM bars
    WINDOW w AS (PARTITION BY symbol)
)
GROUP BY symbol
