WITH returns AS (FROM $returns_volatility WHERE log_ret IS NOT NULL),
candidates AS (
    SELECT a.symbol, b.symbol AS peer, count(*) AS n_days, corr(a.log_ret, b.log_ret) AS corr
    FROM returns AS a JOIN returns AS b ON a.date = b.date AND a.symbol <> b.symbol
    GROUP BY ALL
    HAVING n_days >= 60 AND min(a.log_ret) < max(a.log_ret) AND min(b.log_ret) < max(b.log_ret)
)
SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY round(corr, 12) DESC, peer))::INT AS peer_rank,
    peer, n_days, corr
FROM candidates
QUALIFY peer_rank <= 5
