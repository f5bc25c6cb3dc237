SELECT DISTINCT event_id, sent_at,
    CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty'
        WHEN NOT json_valid(payload) THEN 'invalid'
        ELSE 'no_records' END AS problem,
    payload
FROM arrival_events ANTI JOIN $arrival_log USING (event_id)
