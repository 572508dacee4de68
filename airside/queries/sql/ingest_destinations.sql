-- The landed destination records with both names opened.
-- uses: landed_records
SELECT record ->> 'country' AS country, record ->> 'iata' AS iata,
    record ->> '$.publicName.dutch' AS dutch, record ->> '$.publicName.english' AS english
FROM landed_records
WHERE endpoint = 'destinations'
