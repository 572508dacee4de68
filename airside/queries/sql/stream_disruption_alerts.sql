-- The flights that were ever seen late or cancelled.
-- uses: sightings
SELECT id, flight_punctuality_status AS alert, min(updated_at) AS first_reported,
    max(updated_at) AS last_reported, max(delay_minutes) AS max_delay_min
FROM sightings
WHERE id IS NOT NULL AND flight_punctuality_status IN ('Late', 'Cancelled')
GROUP BY ALL
