WITH RECURSIVE passes AS (
    SELECT symbol, count(*) AS n_returns, 0 AS n_rounds, list(log_ret) AS kept
    FROM $returns_volatility
    WHERE log_ret IS NOT NULL
    GROUP BY symbol
    UNION ALL
    SELECT symbol, n_returns, n_rounds + 1,
        [r FOR r IN kept IF r BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])]
            AS inside
    FROM (SELECT *, list_aggregate(kept, 'quantile_cont', [0.25, 0.75]) AS q FROM passes)
    WHERE len(inside) < len(kept)
)
SELECT symbol, n_returns, n_rounds, len(kept) AS n_kept,
    q[1] - 1.5 * (q[2] - q[1]) AS lower_fence, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence,
    list_stddev_samp(kept) AS std_kept
FROM (SELECT *, list_aggregate(kept, 'quantile_cont', [0.25, 0.75]) AS q FROM passes)
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY symbol)
