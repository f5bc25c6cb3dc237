WITH bars AS $vendor_bars
SELECT symbol, feature, min(features[k]) AS data_min, max(features[k]) AS data_max,
    count(*) AS n_rows
FROM $usable_rows, $feature_names
GROUP BY ALL
