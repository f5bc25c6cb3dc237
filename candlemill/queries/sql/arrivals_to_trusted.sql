WITH notices AS (
    SELECT object_key, count(*) AS n_notices FROM $arrival_log WHERE triggers GROUP BY ALL
),
published AS (SELECT object_key, count(*) AS n FROM $landing_to_trusted GROUP BY ALL)
SELECT object_key, n_notices, coalesce(file.status, 500) AS status,
    if(file.status IS NULL, 'missing', reason) AS reason,
    CASE WHEN file.status = 200 THEN
        replace(replace(replace(object_key, 'landing', 'trusted'), '.csv', '.parquet'),
            'raw_', 'clean_')
    END AS trusted_key,
    if(file.status = 200, coalesce(published.n, 0), NULL) AS n_feature_rows
FROM notices
LEFT JOIN $landing_file_status AS file USING (object_key)
LEFT JOIN published USING (object_key)
