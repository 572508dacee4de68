-- The days and statuses of the curated table once the landed rows are in it.
-- uses: all_sightings, refresh_changed_days
SELECT s.scheduleDate, flight_punctuality_status,
    count(*) AS flight_count, avg(delay_minutes) AS avg_delay_min,
    avg(congestion_index) AS avg_congestion, count(*) AS scored_rows
FROM all_sightings s
JOIN refresh_changed_days h
    ON s.scheduleDate IS NOT DISTINCT FROM h.scheduleDate
    AND s.traffic_hour IS NOT DISTINCT FROM h.traffic_hour
GROUP BY ALL
