-- The mean load of each hour of each weekday.
-- uses: sightings
WITH cells AS (
    SELECT h.traffic_hour, isodow(flight_date) AS weekday,
        count(*) FILTER (s.traffic_hour = h.traffic_hour) / count(DISTINCT flight_date) AS mean
    FROM (SELECT range::INT AS traffic_hour FROM range(24)) h
    LEFT JOIN sightings s ON flight_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT traffic_hour,
    max(mean) FILTER (weekday = 1) AS monday,
    max(mean) FILTER (weekday = 2) AS tuesday,
    max(mean) FILTER (weekday = 3) AS wednesday,
    max(mean) FILTER (weekday = 4) AS thursday,
    max(mean) FILTER (weekday = 5) AS friday,
    max(mean) FILTER (weekday = 6) AS saturday,
    max(mean) FILTER (weekday = 7) AS sunday
FROM cells
GROUP BY 1
