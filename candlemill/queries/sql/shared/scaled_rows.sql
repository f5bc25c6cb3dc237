-- The usable rows of `bars`, with their features `scaled` to 0..1 within each series.
SELECT series, symbol, date, position, n_rows, close AS target, list(value ORDER BY k) AS scaled
FROM (
    SELECT series, symbol, date, position, n_rows, close, k,
        min(features[k]) OVER w AS lowest,
        max(features[k]) OVER w - lowest AS width,
        (features[k] - lowest) / if(width < 1e-9, 1, width) AS value
    FROM $usable_rows, $feature_names
    WINDOW w AS (PARTITION BY series, k)
)
GROUP BY ALL
