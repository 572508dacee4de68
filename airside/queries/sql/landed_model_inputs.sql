-- The delay model's inputs for each landed row, with loads counted over stored and landed rows.
-- uses: all_sightings
SELECT id, traffic_hour, no_flights_in_airport, no_flights_in_terminal,
    no_flights_in_airport / max(no_flights_in_airport) OVER (PARTITION BY scheduleDate)
        AS congestion_index,
    airlineCode, flightDirection, terminal, serviceType
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY scheduleDate, traffic_hour) AS no_flights_in_airport,
        count(*) OVER (PARTITION BY scheduleDate, traffic_hour, terminal) AS no_flights_in_terminal
    FROM all_sightings
)
QUALIFY is_landed
