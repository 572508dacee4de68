-- Rows per direction and route.
-- uses: sightings
SELECT flightDirection, destination_route, count(*) AS flight_count FROM sightings GROUP BY ALL
