-- Each week's ten routes with the most minutes lost.
-- uses: latest_sightings
SELECT *,
    row_number() OVER (
        PARTITION BY week_start ORDER BY lost_minutes DESC, destination_route
    )::INT AS route_rank
FROM (
    SELECT date_trunc('week', flight_date)::DATE AS week_start, destination_route,
        count(*) AS flights, count(*) FILTER (is_behind) AS delayed_flights,
        (sum(delay_minutes) FILTER (is_behind))::BIGINT AS lost_minutes
    FROM latest_sightings
    WHERE flight_date IS NOT NULL
    GROUP BY 1, 2
)
WHERE lost_minutes > 0
QUALIFY route_rank <= 10
