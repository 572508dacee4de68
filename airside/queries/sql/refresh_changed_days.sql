-- The hours of the curated table once the landed rows are in it.
-- uses: all_sightings
SELECT scheduleDate, traffic_hour,
    count(*) AS row_count,
    count(*) FILTER (is_behind) AS delayed_rows,
    count(*) AS no_flights_in_airport,
    count(*) / max(count(*)) OVER (PARTITION BY scheduleDate) AS congestion_index,
    bool_or(bool_or(is_landed)) OVER (PARTITION BY scheduleDate) AS is_rewritten
FROM all_sightings
GROUP BY scheduleDate, traffic_hour
