WITH bars AS $vendor_bars
SELECT *
FROM $column_correlations
