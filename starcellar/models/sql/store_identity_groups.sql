WITH RECURSIVE
sightings AS (
    SELECT DISTINCT
        store_id,
        nullif(nullif(lower(trim(COLUMNS('^(name|address|city|zipcode)$'), ' ')), ''), 'unknown') AS "\1"
    FROM ${parsed_feed}
    WHERE store_id IS NOT NULL
),
links AS (
    SELECT a.store_id, b.store_id AS other FROM sightings a JOIN sightings b USING (address, zipcode)
    UNION
    SELECT a.store_id, b.store_id FROM sightings a JOIN sightings b USING (name, city)
),
reached AS (
    SELECT store_id, store_id AS other FROM sightings
    UNION
    SELECT reached.store_id, links.other FROM reached JOIN links ON links.store_id = reached.other
)
SELECT store_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY store_id
