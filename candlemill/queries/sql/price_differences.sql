WITH redundant AS (
    SELECT symbol, string_agg(col_b, ',' ORDER BY col_b) AS names
    FROM $redundant_price_columns
    WHERE col_a = 'close'
    GROUP BY ALL
)
SELECT symbol, date, close,
    if(contains(names, 'open'), open - close, open) AS open_value,
    if(contains(names, 'high'), high - close, high) AS high_value,
    if(contains(names, 'low'), low - close, low) AS low_value,
    coalesce(names, '') AS replaced
FROM $vendor_bars LEFT JOIN redundant USING (symbol)
