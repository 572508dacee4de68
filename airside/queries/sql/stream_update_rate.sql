-- Rows and distinct flights per hour-long span that starts at a poll.
-- uses: sightings
SELECT span_start, span_start + INTERVAL 1 HOUR AS span_end, count(*) AS row_count,
    count(DISTINCT id) AS flights
FROM (
    SELECT id,
        time_bucket(INTERVAL 12 MINUTE, updated_at) - to_minutes(unnest(range(0, 60, 12)))
            AS span_start
    FROM sightings
    WHERE updated_at IS NOT NULL
)
GROUP BY ALL
