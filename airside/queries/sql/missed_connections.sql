-- Every landed passenger flight against every departure of its airline.
-- uses: latest_sightings
WITH planned AS (
    SELECT *, scheduleDateTime::TIMESTAMP AS due
    FROM latest_sightings
    WHERE serviceType = 'J' AND airlineCode IS NOT NULL AND scheduleDateTime IS NOT NULL
)
SELECT a.id, a.airlineCode, a.delay_minutes,
    count(d.id) AS connections,
    count(*) FILTER (d.is_cancelled) AS cancelled,
    count(*) FILTER (
        NOT d.is_cancelled AND d.due < a.actualLandingTime::TIMESTAMP + INTERVAL 45 MINUTE
    ) AS missed
FROM planned a
LEFT JOIN planned d
    ON d.airlineCode = a.airlineCode AND d.flightDirection = 'D'
    AND date_diff('minute', a.due, d.due) BETWEEN 45 AND 180
WHERE a.flightDirection = 'A' AND a.actualLandingTime IS NOT NULL AND NOT a.is_cancelled
GROUP BY ALL
