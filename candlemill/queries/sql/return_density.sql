WITH returns AS (FROM $returns_volatility WHERE log_ret IS NOT NULL),
ranges AS (
    SELECT symbol, count(*) AS n, min(log_ret) AS lowest, max(log_ret) - lowest AS width,
        stddev_samp(log_ret) * pow(n, -0.2) AS h
    FROM returns
    GROUP BY symbol
    HAVING count(DISTINCT log_ret) > 1
),
grid AS (SELECT *, lowest + point * width / 199 AS x FROM ranges, range(200) AS numbers(point))
SELECT symbol, point::INT AS point, x,
    avg(exp(-0.5 * ((x - log_ret) / h) ^ 2) / (h * sqrt(2 * pi()))) AS density,
    density * n * width / 50 AS scaled_density
FROM grid JOIN returns USING (symbol)
GROUP BY symbol, point, x, n, width
