-- The landed flight records with their origin and with nested values opened.
-- uses: landed_records
SELECT response_id, record_no,
    record ->> 'id' AS id,
    record ->> 'lastUpdatedAt' AS lastUpdatedAt,
    record ->> 'actualLandingTime' AS actualLandingTime,
    record ->> 'estimatedLandingTime' AS estimatedLandingTime,
    record ->> 'expectedTimeOnBelt' AS expectedTimeOnBelt,
    record ->> 'flightDirection' AS flightDirection,
    record ->> 'flightName' AS flightName,
    try_cast((record -> 'flightNumber')::VARCHAR AS INT) AS flightNumber,
    try_cast((record -> 'isOperationalFlight')::VARCHAR AS BOOLEAN) AS isOperationalFlight,
    record ->> 'mainFlight' AS mainFlight,
    record ->> 'prefixIATA' AS prefixIATA,
    record ->> 'prefixICAO' AS prefixICAO,
    try_cast((record -> 'airlineCode')::VARCHAR AS BIGINT) AS airlineCode,
    record ->> 'scheduleDateTime' AS scheduleDateTime,
    record ->> 'scheduleDate' AS scheduleDate,
    record ->> 'scheduleTime' AS scheduleTime,
    record ->> 'serviceType' AS serviceType,
    try_cast((record -> 'terminal')::VARCHAR AS INT) AS terminal,
    record ->> 'schemaVersion' AS schemaVersion,
    record ->> '$.aircraftType.iataMain' AS iataMain,
    record ->> '$.aircraftType.iataSub' AS iataSub,
    try_cast(record -> '$.baggageClaim.belts' AS VARCHAR[]) AS belts,
    try_cast(record -> '$.publicFlightState.flightStates' AS VARCHAR[]) AS flightStates,
    try_cast(record -> '$.route.destinations' AS VARCHAR[]) AS destinations,
    record ->> '$.route.eu' AS eu,
    try_cast((record -> '$.route.visa')::VARCHAR AS BOOLEAN) AS visa
FROM landed_records
WHERE endpoint = 'flights'
