-- Each day's runs of hours with a congestion index of at least 0.8.
-- uses: loaded_sightings
WITH congested AS (
    SELECT DISTINCT flight_date, traffic_hour, no_flights_in_airport AS flights
    FROM loaded_sightings
    WHERE congestion_index >= 0.8 AND flight_date IS NOT NULL AND traffic_hour IS NOT NULL
)
SELECT flight_date, min(traffic_hour) AS first_hour, max(traffic_hour) AS last_hour,
    sum(flights)::BIGINT AS flight_count,
    first(traffic_hour ORDER BY flights DESC, traffic_hour) AS peak_hour
FROM (
    SELECT *,
        traffic_hour - row_number() OVER (PARTITION BY flight_date ORDER BY traffic_hour) AS run
    FROM congested
)
GROUP BY flight_date, run
