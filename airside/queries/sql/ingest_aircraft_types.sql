-- The landed aircraft type records.
-- uses: landed_records
SELECT record ->> 'iataMain' AS iataMain, record ->> 'iataSub' AS iataSub,
    record ->> 'longDescription' AS longDescription,
    record ->> 'shortDescription' AS shortDescription
FROM landed_records
WHERE endpoint = 'aircrafttypes'
