-- The load and congestion index per date and hour.
-- uses: loaded_sightings
SELECT DISTINCT scheduleDate, traffic_hour, no_flights_in_airport, congestion_index
FROM loaded_sightings
