-- Punctuality for every subset of four dimensions.
-- uses: sightings
SELECT grouping(airlineCode, flightDirection, terminal, serviceType)::INT AS rolled_up,
    airlineCode, flightDirection, terminal, serviceType,
    count(*) AS flight_count,
    count(*) FILTER (is_behind) AS delayed_rows,
    count(*) FILTER (flight_punctuality_status = 'Early') AS early_rows,
    count(*) FILTER (is_cancelled) AS cancelled_rows,
    avg(delay_minutes) AS avg_delay_min
FROM sightings
GROUP BY CUBE (airlineCode, flightDirection, terminal, serviceType)
HAVING count(*) > 0
