-- The errors of the estimates that stood at set times before each landing.
-- uses: sightings, latest_sightings
SELECT airlineCode, lead_minutes, count(*) AS flights, avg(miss) AS mean_error_min,
    avg(abs(miss)) AS mean_abs_error_min, max(abs(miss))::INT AS max_abs_error_min
FROM (
    SELECT DISTINCT ON (f.id, lead_minutes) f.airlineCode, lead_minutes,
        date_diff('minute', landing, s.estimatedLandingTime::TIMESTAMP) AS miss
    FROM (
        SELECT id, airlineCode, actualLandingTime::TIMESTAMP AS landing,
            unnest([15, 30, 60, 120]) AS lead_minutes
        FROM latest_sightings
        WHERE flightDirection = 'A'
    ) f
    JOIN sightings s ON f.id = s.id
    WHERE s.estimatedLandingTime IS NOT NULL
        AND s.lastUpdatedAt::TIMESTAMP <= landing - to_minutes(lead_minutes)
    ORDER BY f.id, lead_minutes, s.lastUpdatedAt DESC, s.estimatedLandingTime DESC
)
GROUP BY ALL
