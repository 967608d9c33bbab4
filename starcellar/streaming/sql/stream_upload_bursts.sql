WITH
gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY object_name ORDER BY event_time) AS gap
    FROM ${route_upload_events}
    WHERE action = 'run'
),
bursts AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECONDS) OVER (PARTITION BY object_name ORDER BY event_time) AS burst
    FROM gaps
)
SELECT object_name, min(event_time) AS first_event, max(event_time) AS last_event, count(*) AS event_count
FROM bursts
GROUP BY object_name, burst
