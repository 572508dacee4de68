-- The enriched flights table.
-- uses: sightings
SELECT * EXCLUDE (
    updated_at, flight_date, stops, flightStates, flight_event_time, traffic_time, traffic_hour,
    delay_minutes, flight_punctuality_status, is_behind, is_cancelled
)
FROM sightings
