-- The labelled rows with load features and ranked categories.
-- uses: loaded_sightings
WITH examples AS (
    SELECT *,
        count(airlineCode) OVER (PARTITION BY airlineCode) AS airline_rows,
        count(flightDirection) OVER (PARTITION BY flightDirection) AS direction_rows,
        count(terminal) OVER (PARTITION BY terminal) AS terminal_rows,
        count(serviceType) OVER (PARTITION BY serviceType) AS service_rows
    FROM loaded_sightings
    WHERE delay_minutes IS NOT NULL AND NOT is_cancelled
)
SELECT id, lastUpdatedAt, traffic_hour, no_flights_in_airport, no_flights_in_terminal,
    congestion_index,
    dense_rank() OVER (ORDER BY airline_rows DESC, airlineCode::VARCHAR)::DOUBLE - 1
        AS airlineCode_idx,
    dense_rank() OVER (ORDER BY direction_rows DESC, flightDirection)::DOUBLE - 1
        AS flightDirection_idx,
    dense_rank() OVER (ORDER BY terminal_rows DESC, terminal::VARCHAR)::DOUBLE - 1 AS terminal_idx,
    dense_rank() OVER (ORDER BY service_rows DESC, serviceType)::DOUBLE - 1 AS serviceType_idx,
    is_behind::DOUBLE AS is_delayed
FROM examples
