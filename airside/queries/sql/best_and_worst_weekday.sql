-- The weekday with the highest share of delays and that with the highest share of early flights.
-- uses: sightings
SELECT DISTINCT ON (verdict) verdict, weekday, flight_count, share
FROM (
    SELECT isodow(flight_date)::INT AS weekday, count(*) AS flight_count,
        count(*) FILTER (is_behind) / count(*) AS worst,
        count(*) FILTER (flight_punctuality_status = 'Early') / count(*) AS best
    FROM sightings
    WHERE flight_date IS NOT NULL
    GROUP BY 1
) UNPIVOT (share FOR verdict IN (worst, best))
ORDER BY verdict, share DESC, weekday
