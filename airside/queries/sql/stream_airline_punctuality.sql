-- Rows and mean delay per airline and status.
-- uses: sightings, airlines
SELECT airlineCode, flight_punctuality_status, airline_name, count(*) AS flight_count,
    avg(delay_minutes) AS avg_delay_min
FROM sightings LEFT JOIN airlines USING (airlineCode)
GROUP BY ALL
