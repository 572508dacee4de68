-- Codeshares per selling and carrying airline.
-- uses: latest_sightings
SELECT selling_airline, carrying_airline, count(*) AS codeshares,
    count(DISTINCT carrier) AS carrier_flights
FROM (
    SELECT DISTINCT ON (s.id)
        s.airlineCode AS selling_airline, c.airlineCode AS carrying_airline, c.id AS carrier
    FROM latest_sightings s
    LEFT JOIN latest_sightings c ON s.scheduleDate = c.scheduleDate AND s.mainFlight = c.flightName
    WHERE s.mainFlight <> s.flightName
    ORDER BY s.id, c.id
)
GROUP BY ALL
