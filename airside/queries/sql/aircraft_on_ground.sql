-- The running balance of arrivals and departures.
-- uses: movements
SELECT *, balance - least(0, min(balance) OVER ()) AS on_ground
FROM (
    SELECT traffic_time,
        count(*) FILTER (flightDirection = 'A') AS arrivals,
        count(*) FILTER (flightDirection = 'D') AS departures,
        (sum(arrivals - departures) OVER (ORDER BY traffic_time))::BIGINT AS balance
    FROM movements
    WHERE flightDirection IN ('A', 'D')
    GROUP BY 1
)
