-- The loads per date, hour and terminal.
-- uses: loaded_sightings
SELECT DISTINCT scheduleDate, traffic_hour, terminal,
    no_flights_in_terminal, no_flights_in_airport, congestion_index
FROM loaded_sightings
