-- Arrival punctuality per day, over seven days and a week earlier.
-- uses: latest_sightings
WITH days AS (
    SELECT flight_date, count(*) AS flights, count(*) FILTER (is_behind) AS delayed_flights,
        count(*) FILTER (is_cancelled) AS cancelled, delayed_flights / flights AS delayed_share
    FROM latest_sightings
    WHERE flightDirection = 'A' AND flight_date IS NOT NULL
    GROUP BY 1
)
SELECT *,
    (
        SELECT sum(e.delayed_flights) / sum(e.flights) FROM days e
        WHERE e.flight_date BETWEEN d.flight_date - 6 AND d.flight_date
    ) AS delayed_share_7d,
    (SELECT e.delayed_share FROM days e WHERE e.flight_date = d.flight_date - 7)
        AS share_week_before
FROM days d
