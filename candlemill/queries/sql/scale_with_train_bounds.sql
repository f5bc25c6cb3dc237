WITH bars AS $vendor_bars,
marked AS (
    SELECT *, greatest(n_rows - 15, 0) * 4 // 5 AS n_train, position < n_train + 15 AS fitted
    FROM $usable_rows
    WHERE n_train > 0
),
cells AS (
    SELECT symbol, date, fitted, k,
        min(features[k]) FILTER (fitted) OVER w AS lowest,
        max(features[k]) FILTER (fitted) OVER w - lowest AS width,
        (features[k] - lowest) / if(width < 1e-9, 1, width) AS value
    FROM marked, $feature_names
    WINDOW w AS (PARTITION BY symbol, k)
)
SELECT symbol, date, fitted, scaled[1] AS close, scaled[2] AS variation_pct,
    scaled[3] AS sma_5, scaled[4] AS sma_15, scaled[5] AS sma_30,
    scaled[6] AS ema_5, scaled[7] AS ema_15, scaled[8] AS ema_30, scaled[9] AS rsi,
    scaled[10] AS volume, scaled[11] AS vol_variation_pct, scaled[12] AS vol_variation_pct_10,
    scaled[13] AS day_of_week_num, scaled[14] AS month_num
FROM (SELECT symbol, date, fitted, list(value ORDER BY k) AS scaled FROM cells GROUP BY ALL)
