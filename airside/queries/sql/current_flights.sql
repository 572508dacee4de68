-- The latest-state table.
-- uses: latest_sightings
SELECT * EXCLUDE (
    updated_at, flight_date, stops, flightStates, flight_event_time, traffic_hour, is_behind,
    is_cancelled
)
FROM latest_sightings
