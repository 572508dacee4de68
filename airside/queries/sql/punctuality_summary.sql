-- Rows and mean delay per status.
-- uses: sightings
SELECT flight_punctuality_status, count(*) AS flight_count, avg(delay_minutes) AS avg_delay_min
FROM sightings
GROUP BY ALL
