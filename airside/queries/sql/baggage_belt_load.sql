-- Flights and peak occupation per belt and day.
-- uses: latest_sightings
WITH occupations AS (
    SELECT id, expectedTimeOnBelt, expectedTimeOnBelt::TIMESTAMP AS since,
        unnest(list_distinct(string_split(baggageClaim[6:], ', '))) AS belt
    FROM latest_sightings
    WHERE NOT is_cancelled AND isOperationalFlight IS NOT false
)
SELECT belt, expectedTimeOnBelt[:10]::DATE AS belt_date, count(*) AS flights,
    max(occupants) AS peak_flights,
    first(expectedTimeOnBelt ORDER BY occupants DESC, expectedTimeOnBelt) AS peak_time
FROM (
    SELECT a.id, a.belt, a.expectedTimeOnBelt, count(*) AS occupants
    FROM occupations a
    JOIN occupations b
        ON a.belt = b.belt AND b.since <= a.since AND a.since < b.since + INTERVAL 30 MINUTE
    GROUP BY ALL
)
WHERE belt <> ''
GROUP BY 1, 2
