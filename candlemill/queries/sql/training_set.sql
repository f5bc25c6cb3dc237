WITH bars AS $vendor_bars
SELECT * EXCLUDE (series)
FROM $samples
