WITH bars AS $vendor_bars,
tests AS (
    SELECT symbol, close AS actual, lag(features) OVER (PARTITION BY symbol ORDER BY date) AS newest
    FROM $usable_rows
    QUALIFY position >= 15 + greatest(n_rows - 15, 0) * 4 // 5
)
SELECT symbol, feature AS method, count(*) AS n, avg(abs(newest[k] - actual)) AS mae,
    sqrt(avg((newest[k] - actual) ^ 2)) AS rmse,
    avg(abs((newest[k] - actual) / actual)) FILTER (actual <> 0) AS mape
FROM tests, $feature_names
WHERE regexp_full_match(feature, 'close|[se]ma_.*')
GROUP BY ALL
