-- The exact percentiles of each airline's arrival delays.
-- uses: sightings
SELECT airlineCode, len(delays) AS flight_count,
    delays[(50 * len(delays) + 99) // 100] AS p50_delay_min,
    delays[(90 * len(delays) + 99) // 100] AS p90_delay_min,
    delays[(99 * len(delays) + 99) // 100] AS p99_delay_min
FROM (
    SELECT airlineCode, list(delay_minutes ORDER BY delay_minutes) AS delays
    FROM sightings
    WHERE flightDirection = 'A' AND delay_minutes IS NOT NULL AND NOT is_cancelled
    GROUP BY 1
)
