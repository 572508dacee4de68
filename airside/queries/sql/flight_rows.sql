-- Stored and landed flight rows in one shape, with lists as text.
-- uses: ingest_flights
SELECT * EXCLUDE (aircraftType, aircraft, baggageClaim, publicFlightState, route),
    CASE WHEN json_valid(aircraft) THEN aircraft ->> 'iataMain' END AS iataMain,
    CASE WHEN json_valid(aircraft) THEN aircraft ->> 'iataSub' END AS iataSub,
    baggageClaim['belts'] AS belts,
    publicFlightState['flightStates'] AS flightStates,
    route['destinations'] AS destinations,
    route['eu'] AS eu,
    route['visa'] = 'true' AS visa,
    false AS is_landed
FROM (SELECT *, replace(aircraftType, '''', '"') AS aircraft FROM raw_flights)
UNION ALL BY NAME
SELECT * REPLACE (
        belts::VARCHAR AS belts,
        flightStates::VARCHAR AS flightStates,
        destinations::VARCHAR AS destinations
    ),
    true AS is_landed
FROM ingest_flights
