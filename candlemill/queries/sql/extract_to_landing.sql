SELECT symbol, snapshot_date, if(count(date) > 0, 200, 404) AS status, count(date) AS n_rows,
    min(date) AS first_date, max(date) AS last_date,
    if(count(date) > 0, any_value(landing_key), NULL) AS landing_key
FROM $zone_manifest LEFT JOIN $snapshot_bars USING (symbol, snapshot_date)
GROUP BY symbol, snapshot_date
