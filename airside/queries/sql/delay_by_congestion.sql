-- Delays per direction and tenth of the congestion index, found in whole numbers.
-- uses: loaded_sightings
SELECT flightDirection, ((10 * no_flights_in_airport + peak - 1) // peak)::INT AS congestion_band,
    count(*) AS flight_count, avg(is_behind::INT) AS delayed_share,
    avg((flight_punctuality_status = 'Late')::INT) AS late_share,
    avg(delay_minutes) AS avg_delay_min
FROM (
    SELECT *, max(no_flights_in_airport) OVER (PARTITION BY scheduleDate) AS peak
    FROM loaded_sightings
)
WHERE delay_minutes IS NOT NULL AND NOT is_cancelled
GROUP BY 1, 2
