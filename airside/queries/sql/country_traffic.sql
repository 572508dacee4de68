-- Distinct flights and airports per country.
-- uses: flight_stops_with_destination
SELECT country, count(DISTINCT id) AS flights,
    count(DISTINCT id) FILTER (flightDirection = 'A') AS arriving_flights,
    count(DISTINCT id) FILTER (flightDirection = 'D') AS departing_flights,
    count(DISTINCT stop_code) AS airports
FROM flight_stops_with_destination
WHERE id IS NOT NULL AND stop_code IS NOT NULL
GROUP BY 1
