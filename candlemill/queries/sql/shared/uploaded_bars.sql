-- The bars of every valid upload, current or overwritten, one series per upload.
SELECT upload_id AS series, upload_id, is_current, object_key, symbol, snapshot_date,
    cells[1]::DATE AS date,
    numbers[list_position(fields, 'Open')] AS open,
    numbers[list_position(fields, 'High')] AS high,
    numbers[list_position(fields, 'Low')] AS low,
    numbers[list_position(fields, 'Close')] AS close,
    try_cast(trunc(try_cast(cells[list_position(fields, 'Volume')] AS DECIMAL(38, 18))) AS BIGINT)
        AS volume
FROM (
    SELECT *, [
        if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(cell AS DOUBLE)),
            try_cast(cell AS DOUBLE), NULL)
        FOR cell IN cells
    ] AS numbers
    FROM (
        SELECT * EXCLUDE (data_lines), unnest(data_lines) AS cells
        FROM $checked_uploads
        WHERE status = 200
    )
)
