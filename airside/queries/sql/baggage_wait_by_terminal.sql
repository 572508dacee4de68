-- The expected wait for bags per terminal.
-- uses: latest_sightings
SELECT terminal, flights, negative_waits, list_avg(waits) AS avg_wait_min,
    waits[(flights + 1) // 2] AS median_wait_min, waits[(9 * flights + 9) // 10] AS p90_wait_min
FROM (
    SELECT terminal, count(*) FILTER (wait >= 0) AS flights,
        count(*) FILTER (wait < 0) AS negative_waits,
        list(wait ORDER BY wait) FILTER (wait >= 0) AS waits
    FROM (
        SELECT terminal,
            date_diff('minute', actualLandingTime::TIMESTAMP, expectedTimeOnBelt::TIMESTAMP)::INT
                AS wait
        FROM latest_sightings
        WHERE wait IS NOT NULL AND isOperationalFlight IS NOT false
    )
    GROUP BY 1
)
