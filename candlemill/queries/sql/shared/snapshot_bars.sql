-- For each requested symbol and run date, its bars of the ten years that end the day before.
SELECT snapshot_date || symbol AS series, symbol, snapshot_date,
    date, open, high, low, close, volume
FROM $zone_manifest JOIN $vendor_bars USING (symbol)
WHERE date BETWEEN snapshot_date - 1 - INTERVAL 120 MONTH AND snapshot_date - 1
