-- The moments of each symbol's log returns in `bars`, without bias correction.
SELECT symbol, count(log_ret) AS n_returns, avg(log_ret) AS mean_return,
    stddev_samp(log_ret) AS std_return,
    if(count(DISTINCT log_ret) > 1, avg(d ^ 3) / avg(d ^ 2) ^ 1.5, NULL) AS skewness,
    if(count(DISTINCT log_ret) > 1, avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3, NULL) AS excess_kurtosis
FROM (SELECT *, log_ret - avg(log_ret) OVER (PARTITION BY symbol) AS d FROM $log_returns)
GROUP BY symbol
