-- The flights without an outcome that were due over a day before the feed's last ordinary day.
-- uses: latest_sightings
WITH ordinary_days AS (
    SELECT lastUpdatedAt::TIMESTAMP::DATE AS day
    FROM latest_sightings
    WHERE lastUpdatedAt IS NOT NULL
    GROUP BY day
    QUALIFY count(*) >= greatest(2, max(count(*)) OVER () / 10)
)
SELECT id, flightName, flightDirection, scheduleDateTime, lastUpdatedAt,
    flight_punctuality_status, PublicFlightStates_abbrev,
    date_diff(
        'minute', scheduleDateTime::TIMESTAMP, (SELECT max(day)::TIMESTAMP FROM ordinary_days)
    ) AS overdue_minutes
FROM latest_sightings
WHERE actualLandingTime IS NULL
    AND NOT regexp_matches(coalesce(flightStates, ''), 'ARR|LND|DEP|CNX|DIV')
    AND overdue_minutes > 24 * 60
