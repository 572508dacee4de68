-- The flights that move an aircraft at a known time.
-- uses: latest_sightings
SELECT *
FROM latest_sightings
WHERE traffic_time IS NOT NULL AND NOT is_cancelled AND isOperationalFlight IS NOT false
