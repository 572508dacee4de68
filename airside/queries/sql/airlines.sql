-- One row per airline.
SELECT DISTINCT ON (nvls)
    nvls AS airlineCode, publicName AS airline_name, iata AS airline_iata, icao AS airline_icao
FROM raw_airlines
ORDER BY nvls, publicName, iata, icao
