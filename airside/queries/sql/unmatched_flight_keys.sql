-- The keys that flights name and the dimensions lack.
-- uses: sightings, airports
SELECT dimension, key_code, sub_code, count(*) AS flight_rows, count(DISTINCT id) AS flights
FROM (
    SELECT 'airlines' AS dimension, airlineCode::VARCHAR AS key_code, NULL AS sub_code, id
    FROM sightings ANTI JOIN raw_airlines ON airlineCode = nvls
    UNION ALL
    SELECT 'aircraft_types', iataMain, iataSub, id
    FROM sightings ANTI JOIN raw_aircraft_types USING (iataMain, iataSub)
    WHERE iataSub IS NOT NULL
    UNION ALL
    SELECT 'destinations', iata, NULL, id
    FROM (SELECT id, unnest(list_distinct(stops)) AS iata FROM sightings)
    ANTI JOIN airports USING (iata)
)
WHERE key_code IS NOT NULL
GROUP BY ALL
