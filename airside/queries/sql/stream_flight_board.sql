-- Each flight's latest state and its number of sightings.
-- uses: latest_sightings
SELECT id, lastUpdatedAt, flightName, flightDirection, destination_route, scheduleDateTime,
    PublicFlightStates_exp, terminal, baggageClaim, delay_minutes, flight_punctuality_status,
    sightings
FROM latest_sightings
JOIN (SELECT id, count(*) AS sightings FROM raw_flights GROUP BY id) USING (id)
