-- The updates between which each departure left.
-- uses: sightings, latest_sightings
WITH departed AS (
    SELECT id, min(lastUpdatedAt) AS departed_by
    FROM sightings
    WHERE contains(flightStates, 'DEP') AND lastUpdatedAt IS NOT NULL
    GROUP BY id
),
waiting AS (
    SELECT id, max(lastUpdatedAt) AS last_seen_waiting
    FROM sightings JOIN departed USING (id)
    WHERE lastUpdatedAt < departed_by
    GROUP BY id
)
SELECT id, flightName, scheduleDateTime, last_seen_waiting, departed_by,
    date_diff('minute', scheduleDateTime::TIMESTAMP, last_seen_waiting::TIMESTAMP)::INT
        AS min_delay_min,
    date_diff('minute', scheduleDateTime::TIMESTAMP, departed_by::TIMESTAMP)::INT AS max_delay_min
FROM latest_sightings JOIN departed USING (id) LEFT JOIN waiting USING (id)
WHERE flightDirection = 'D' AND NOT is_cancelled
