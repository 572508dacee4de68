-- Every stored flight row with its airline.
-- uses: airlines
SELECT id, lastUpdatedAt, flightName, f.airlineCode, airline_name, airline_iata, airline_icao,
    a.airlineCode IS NOT NULL AS is_matched
FROM raw_flights f LEFT JOIN airlines a ON f.airlineCode = a.airlineCode
