-- The latest-state table once the landed rows are merged in.
-- uses: ranked_sightings
SELECT * EXCLUDE (
        updated_at, flight_date, stops, flightStates, flight_event_time, traffic_hour, is_behind,
        is_cancelled, is_landed, place
    ),
    CASE
        WHEN bool_and(is_landed) OVER (PARTITION BY id) THEN 'inserted'
        WHEN is_landed THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM ranked_sightings
QUALIFY place = 1
