-- Every upload of a landing CSV, with its header, its data lines as lists of cells and its status.
WITH split AS (
    SELECT upload_id, object_key,
        upload_id = max(upload_id) OVER (PARTITION BY object_key) AS is_current,
        split_part(object_key, '/', 2) AS folder,
        [string_split(line, ',') FOR line IN regexp_split_to_array(body, '\r?\n') IF line <> '']
            AS lines
    FROM landing_files
    WHERE starts_with(object_key, 'landing/') AND ends_with(object_key, '.csv')
),
sorted AS (
    SELECT * EXCLUDE (lines),
        [cells FOR cells IN lines IF cells[1] = 'Price'] AS price_lines,
        [cells FOR cells IN lines IF cells[1] = 'Ticker'] AS ticker_lines,
        [cells FOR cells IN lines IF cells[1] NOT IN ('Price', 'Ticker', 'Date')] AS data_lines
    FROM split
),
files AS MATERIALIZED (
    SELECT upload_id, object_key, is_current, data_lines,
        price_lines[1] AS fields, ticker_lines[1][2] AS symbol,
        if(regexp_full_match(folder, '\d\d-\d\d-\d{4}'),
            try_strptime(folder, '%d-%m-%Y')::DATE, NULL) AS snapshot_date,
        coalesce(
            len(price_lines) = 1 AND len(ticker_lines) = 1 AND symbol <> ''
            AND list_sort([f FOR f IN fields IF f IN ('Open', 'High', 'Low', 'Close', 'Volume')])
                = ['Close', 'High', 'Low', 'Open', 'Volume'],
            false
        ) AS has_header
    FROM sorted
),
bad_lines AS (
    SELECT upload_id, '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?' AS number_or_empty
    FROM (SELECT upload_id, fields, unnest(data_lines) AS cells FROM files WHERE has_header)
    QUALIFY len(cells) > len(fields)
        OR NOT regexp_full_match(cells[1], '\d{4}-\d\d-\d\d') OR try_cast(cells[1] AS DATE) IS NULL
        OR count(*) OVER (PARTITION BY upload_id, cells[1]) > 1
        OR NOT regexp_full_match(cells[list_position(fields, 'Close')], number_or_empty)
        OR NOT regexp_full_match(cells[list_position(fields, 'Volume')], number_or_empty)
)
SELECT files.*,
    if(has_header, len(data_lines), NULL) AS n_rows,
    if(has_header, coalesce(bad, 0), NULL) AS n_bad,
    CASE WHEN NOT has_header THEN 'header' WHEN n_bad > 0 THEN 'rows' END AS reason,
    if(reason IS NULL, 200, 500) AS status
FROM files
LEFT JOIN (SELECT upload_id, count(*) AS bad FROM bad_lines GROUP BY ALL) USING (upload_id)
