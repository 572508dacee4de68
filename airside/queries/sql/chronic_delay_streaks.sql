-- Runs of at least three delayed flying days per flight name.
-- uses: latest_sightings
WITH days AS (
    SELECT flightName, flight_date, max(delay_minutes) AS delay,
        row_number() OVER (PARTITION BY flightName ORDER BY flight_date) AS day_no
    FROM latest_sightings
    WHERE flightDirection = 'A' AND flight_date IS NOT NULL AND flightName IS NOT NULL
        AND delay_minutes IS NOT NULL AND NOT is_cancelled
    GROUP BY 1, 2
)
SELECT flightName, min(flight_date) AS first_date, max(flight_date) AS last_date,
    count(*) AS streak_days, sum(delay)::BIGINT AS total_delay_min
FROM (
    SELECT *, day_no - row_number() OVER (PARTITION BY flightName ORDER BY day_no) AS streak
    FROM days
    WHERE delay >= 1
)
GROUP BY flightName, streak
HAVING count(*) >= 3
