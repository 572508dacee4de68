-- The curated flights table.
-- uses: loaded_sightings
SELECT * EXCLUDE (updated_at, flight_date, stops, flightStates, is_behind, is_cancelled)
FROM loaded_sightings
