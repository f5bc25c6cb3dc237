WITH snapshots AS MATERIALIZED (
    FROM $uploaded_bars
    WHERE is_current AND snapshot_date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY symbol, snapshot_date ORDER BY upload_id DESC) = 1
),
steps AS (
    SELECT symbol, snapshot_date,
        lag(snapshot_date) OVER (PARTITION BY symbol ORDER BY snapshot_date)
            AS previous_snapshot_date
    FROM (SELECT DISTINCT symbol, snapshot_date FROM snapshots)
    QUALIFY previous_snapshot_date IS NOT NULL
),
newer AS (FROM steps JOIN snapshots USING (symbol, snapshot_date)),
older AS (
    SELECT steps.*, s.* EXCLUDE (symbol, snapshot_date)
    FROM steps JOIN snapshots AS s
        ON s.symbol = steps.symbol AND s.snapshot_date = previous_snapshot_date
)
SELECT symbol, snapshot_date, date, previous_snapshot_date,
    CASE WHEN o.upload_id IS NULL THEN 'added' WHEN n.upload_id IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    o.close AS old_close, n.close AS new_close, o.volume AS old_volume, n.volume AS new_volume
FROM older AS o FULL JOIN newer AS n USING (symbol, snapshot_date, previous_snapshot_date, date)
WHERE change <> 'changed'
    OR (o.open, o.high, o.low, o.close, o.volume)
        IS DISTINCT FROM (n.open, n.high, n.low, n.close, n.volume)
