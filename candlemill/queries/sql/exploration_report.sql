WITH bars AS MATERIALIZED (SELECT symbol AS series, * FROM $latest_snapshot),
extent AS (
    SELECT symbol, snapshot_date, count(*) AS n_bars,
        min(date) AS first_date, max(date) AS last_date,
        last(volatility ORDER BY date) AS last_volatility
    FROM $log_returns
    GROUP BY ALL
),
redundancy AS (
    SELECT symbol, (count(*) FILTER (corr >= 0.985))::INT AS n_redundant_pairs
    FROM $column_correlations
    WHERE col_a < col_b AND list_has_all(['close', 'high', 'low', 'open'], [col_a, col_b])
    GROUP BY ALL
)
SELECT symbol, snapshot_date, n_bars, first_date, last_date,
    n_returns, mean_return, std_return, skewness, excess_kurtosis,
    last_volatility, n_redundant_pairs, q1, q3, lower_fence, upper_fence, n_outliers
FROM extent
JOIN redundancy USING (symbol)
JOIN $return_moments USING (symbol)
JOIN $close_fences USING (symbol)
