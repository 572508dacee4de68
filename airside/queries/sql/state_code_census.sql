-- Every state code in the stored flight rows.
SELECT state_code,
    state_code IN (
        'SCH', 'EXP', 'AIR', 'ARR', 'LND', 'DEP', 'CNX', 'BRD', 'GCH', 'GTD', 'FIB', 'FIR'
    ) AS is_known,
    count(*) AS flight_rows,
    count(*) FILTER (flightDirection = 'A') AS arrival_rows,
    count(*) FILTER (flightDirection = 'D') AS departure_rows,
    count(DISTINCT id) AS flights
FROM (
    SELECT id, flightDirection,
        unnest(list_distinct(try_cast(publicFlightState['flightStates'] AS VARCHAR[])))
            AS state_code
    FROM raw_flights
)
GROUP BY ALL
