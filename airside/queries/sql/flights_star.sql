-- The curated flights with the names of airline, aircraft type and first stop.
-- uses: loaded_sightings, airlines, aircraft_types, airports
SELECT f.* EXCLUDE (updated_at, flight_date, stops, flightStates, is_behind, is_cancelled),
    airline_name, longDescription AS aircraft_description, stops[1] AS first_stop, country,
    publicName_english AS destination_name
FROM loaded_sightings f
LEFT JOIN airlines USING (airlineCode)
LEFT JOIN aircraft_types USING (iataMain, iataSub)
LEFT JOIN airports ON stops[1] = iata
