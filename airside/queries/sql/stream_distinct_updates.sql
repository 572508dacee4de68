-- The distinct published updates.
-- uses: sightings
SELECT DISTINCT id, updated_at, PublicFlightStates_abbrev AS flight_state
FROM sightings
WHERE id IS NOT NULL AND updated_at IS NOT NULL
