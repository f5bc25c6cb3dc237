-- Every run of 15 scaled rows of `bars` that has a next row, split 80/20 in time.
SELECT series, symbol, (position - 15)::INT AS sample_idx, date AS label_date,
    list(scaled::FLOAT[]) OVER w AS x,
    scaled[1]::FLOAT AS y,
    if(sample_idx < (n_rows - 15) * 4 // 5, 'train', 'test') AS split
FROM $scaled_rows
WINDOW w AS (PARTITION BY series ORDER BY date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)
QUALIFY position >= 15
