SELECT array_to_string(string_split(object_key, '/')[:-2], '/') AS folder,
    count(*) AS n_notices, count(DISTINCT object_key) AS n_files,
    min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM $arrival_log
WHERE triggers
GROUP BY ALL
