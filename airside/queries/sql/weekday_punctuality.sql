-- The share of each status on each weekday.
-- uses: sightings
SELECT isodow(flight_date)::INT AS weekday, flight_punctuality_status, count(*) AS flight_count,
    count(*) / sum(count(*)) OVER (PARTITION BY weekday) AS share
FROM sightings
WHERE flight_date IS NOT NULL
GROUP BY 1, 2
