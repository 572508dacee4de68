-- The nested values of the stored flight rows as lists and fields.
SELECT id, lastUpdatedAt,
    CASE WHEN json_valid(aircraft) THEN aircraft ->> 'iataMain' END AS iataMain,
    CASE WHEN json_valid(aircraft) THEN aircraft ->> 'iataSub' END AS iataSub,
    try_cast(baggageClaim['belts'] AS VARCHAR[]) AS belts,
    try_cast(publicFlightState['flightStates'] AS VARCHAR[]) AS flightStates,
    try_cast(route['destinations'] AS VARCHAR[]) AS destinations,
    route['eu'] AS eu,
    route['visa'] = 'true' AS visa
FROM (SELECT *, replace(aircraftType, '''', '"') AS aircraft FROM raw_flights)
