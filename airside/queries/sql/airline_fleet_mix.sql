-- Movements per airline and aircraft type.
-- uses: movements, airlines, aircraft_types
SELECT airlineCode, iataMain, iataSub, airline_name, longDescription AS aircraft_description,
    count(*) AS movements, count(*) / sum(count(*)) OVER (PARTITION BY airlineCode) AS fleet_share
FROM movements
LEFT JOIN airlines USING (airlineCode)
LEFT JOIN aircraft_types USING (iataMain, iataSub)
GROUP BY 1, 2, 3, 4, 5
