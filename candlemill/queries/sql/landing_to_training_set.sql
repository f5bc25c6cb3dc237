WITH bars AS (SELECT symbol AS series, * FROM $latest_snapshot)
SELECT symbol, snapshot_date, sample_idx, label_date, x, y, split
FROM $samples JOIN (SELECT DISTINCT symbol, snapshot_date FROM bars) USING (symbol)
