-- The distinct stored flight rows with their number of copies.
SELECT id, lastUpdatedAt, scheduleDate, aircraftType, flightStates, copies
FROM (
    SELECT * EXCLUDE (baggageClaim, publicFlightState, route),
        [list_sort(map_entries(m)) FOR m IN [baggageClaim, publicFlightState, route]] AS maps,
        publicFlightState['flightStates'] AS flightStates,
        count(*) AS copies
    FROM raw_flights
    GROUP BY ALL
)
