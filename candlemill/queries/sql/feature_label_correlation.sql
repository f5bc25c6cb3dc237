WITH bars AS $vendor_bars,
pairs AS (
    SELECT symbol, features,
        lead(close) OVER w AS next_close, lead(variation_pct) OVER w AS next_change
    FROM $usable_rows
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
    QUALIFY next_close IS NOT NULL
)
SELECT symbol, feature, count(*) AS n,
    CASE WHEN least(max(value) - min(value), max(next_close) - min(next_close)) >= 1e-9
        THEN corr(value, next_close) END AS corr_close,
    CASE WHEN least(max(value) - min(value), max(next_change) - min(next_change)) >= 1e-9
        THEN corr(value, next_change) END AS corr_change
FROM (SELECT *, features[k] AS value FROM pairs, $feature_names)
GROUP BY ALL
HAVING n >= 15
