-- Each row's status without and with the diversion code.
-- uses: sightings
SELECT s.flight_punctuality_status AS default_status,
    if(contains(flightStates, 'DIV') AND NOT is_cancelled, 'Diverted', s.flight_punctuality_status)
        AS flight_punctuality_status,
    count(*) AS flight_count, count(DISTINCT id) AS flights, avg(delay_minutes) AS avg_delay_min
FROM sightings s
GROUP BY 1, 2
