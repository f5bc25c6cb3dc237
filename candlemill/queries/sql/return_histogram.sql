WITH returns AS (FROM $returns_volatility WHERE log_ret IS NOT NULL),
ranges AS (
    SELECT symbol, if(min(log_ret) = max(log_ret), 0.5, 0) AS margin,
        min(log_ret) - margin AS lowest, (max(log_ret) + margin - lowest) / 50 AS width
    FROM returns
    GROUP BY symbol
),
bins AS (
    SELECT symbol, bin::INT AS bin,
        lowest + bin * width AS bin_lo, lowest + (bin + 1) * width AS bin_hi
    FROM ranges, range(50) AS numbers(bin)
)
SELECT bins.*, count(log_ret) AS n
FROM bins LEFT JOIN returns
    ON returns.symbol = bins.symbol
    AND log_ret > bin_lo - 1e-12 AND (log_ret <= bin_hi - 1e-12 OR bin = 49)
GROUP BY ALL
