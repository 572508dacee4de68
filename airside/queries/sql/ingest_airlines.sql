-- The landed airline records.
-- uses: landed_records
SELECT record ->> 'iata' AS iata, record ->> 'icao' AS icao,
    try_cast((record -> 'nvls')::VARCHAR AS BIGINT) AS nvls, record ->> 'publicName' AS publicName
FROM landed_records
WHERE endpoint = 'airlines'
