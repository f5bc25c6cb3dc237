WITH bars AS $vendor_bars
SELECT symbol, column_name,
    CASE column_name WHEN 'date' THEN 'date' WHEN 'volume' THEN 'bigint'
        WHEN 'day_of_week_num' THEN 'int' WHEN 'month_num' THEN 'int'
        ELSE 'double' END AS data_type,
    count(*) AS n_bars, count(value) AS n_non_null, count(*) FILTER (isinf(value)) AS n_infinite,
    count(*) FILTER (is_complete) AS n_complete
FROM $engineered_cells
GROUP BY ALL
