WITH events AS (
    SELECT DISTINCT event_id, sent_at,
        json_extract(if(json_valid(payload), payload, NULL), '$.Records[*]') AS records
    FROM arrival_events
),
records AS (
    SELECT event_id, sent_at, generate_subscripts(records, 1) - 1 AS place,
        unnest(records) AS record
    FROM events
)
SELECT event_id, place::INT AS record_idx, sent_at,
    record ->> '$.eventName' AS event_name,
    record ->> '$.s3.bucket.name' AS bucket,
    url_decode(replace(record ->> '$.s3.object.key', '+', ' ')) AS object_key,
    coalesce(
        bucket = 'prices' AND starts_with(event_name, 'ObjectCreated:')
        AND starts_with(object_key, 'landing/') AND ends_with(object_key, '.csv'),
        false
    ) AS triggers
FROM records
