WITH bars AS $vendor_bars,
columns AS (
    SELECT symbol, column_name, count(*) AS n, nullif(avg(value), 'NaN') AS mean,
        stddev_samp(if(isfinite(value), value, NULL)) AS deviation,
        bool_or(isinf(value)) AS has_infinity, list(value ORDER BY value) AS sorted
    FROM $engineered_cells
    WHERE is_complete
    GROUP BY ALL
),
ranked AS (
    SELECT *, [
        sorted[floor(r)::INT + 1]
            + (r - floor(r)) * (sorted[ceil(r)::INT + 1] - sorted[floor(r)::INT + 1])
        FOR r IN [(n - 1) * 0.25, (n - 1) * 0.5, (n - 1) * 0.75]
    ] AS quartiles
    FROM columns
)
SELECT symbol, column_name, n, mean,
    if(column_name = 'date' OR has_infinity, NULL, deviation) AS std, sorted[1] AS min_value,
    if(isfinite(quartiles[1]), quartiles[1], NULL) AS q1,
    if(isfinite(quartiles[2]), quartiles[2], NULL) AS median,
    if(isfinite(quartiles[3]), quartiles[3], NULL) AS q3,
    sorted[-1] AS max_value
FROM ranked
