-- Airlines ranked by the delayed share of their arrivals.
-- uses: latest_sightings, airlines
SELECT *,
    CASE WHEN measured > 0 THEN rank() OVER (ORDER BY delayed_share) END::INT AS punctuality_rank
FROM (
    SELECT airlineCode, airline_name, count(*) AS flights,
        count(*) FILTER (is_cancelled) AS cancelled,
        count(delay_minutes) FILTER (NOT is_cancelled) AS measured,
        count(*) FILTER (is_behind) / nullif(measured, 0) AS delayed_share,
        avg(delay_minutes) FILTER (NOT is_cancelled) AS avg_delay_min
    FROM latest_sightings LEFT JOIN airlines USING (airlineCode)
    WHERE flightDirection = 'A' AND airlineCode IS NOT NULL
    GROUP BY 1, 2
)
