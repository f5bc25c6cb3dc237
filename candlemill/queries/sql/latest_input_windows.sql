WITH bounds AS (FROM $fit_minmax_scaler JOIN $feature_names USING (feature)),
bars AS $merged_bars,
scaled AS (
    SELECT symbol, date, list(
        (features[k] - data_min) / if(data_max - data_min < 1e-9, 1, data_max - data_min) ORDER BY k
    )::FLOAT[] AS values
    FROM $usable_rows AS usable JOIN bounds USING (symbol)
    WHERE position >= usable.n_rows - 15
    GROUP BY ALL
)
SELECT symbol, min(date) AS first_date, max(date) AS last_date, list(values ORDER BY date) AS x
FROM scaled
GROUP BY ALL
HAVING count(*) = 15
