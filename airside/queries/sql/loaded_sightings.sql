-- The stored flight rows with the loads of their hour.
-- uses: sightings
SELECT *,
    no_flights_in_airport / max(no_flights_in_airport) OVER (PARTITION BY scheduleDate)
        AS congestion_index
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY scheduleDate, traffic_hour) AS no_flights_in_airport,
        count(*) OVER (PARTITION BY scheduleDate, traffic_hour, terminal) AS no_flights_in_terminal
    FROM sightings
)
