SELECT
    event_id,
    event_time,
    if(json_type(document, '$.data.bucket') = 'VARCHAR', document ->> '$.data.bucket', NULL) AS bucket,
    if(json_type(document, '$.data.name') = 'VARCHAR', document ->> '$.data.name', NULL) AS object_name,
    CASE
        WHEN bucket IS NULL OR object_name IS NULL THEN 'invalid' WHEN bucket = 'feed-landing' THEN 'run' ELSE 'skip'
    END AS action
FROM (SELECT DISTINCT event_id, event_time, if(json_valid(payload), payload, NULL) AS document FROM upload_events)
