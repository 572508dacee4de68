-- Old flight rows and new ones that also have a pier and a gate.
-- uses: landed_records
SELECT id, lastUpdatedAt, schemaVersion, terminal, NULL::VARCHAR AS pier, NULL::VARCHAR AS gate
FROM raw_flights
UNION ALL
SELECT record ->> 'id', record ->> 'lastUpdatedAt', record ->> 'schemaVersion',
    try_cast((record -> 'terminal')::VARCHAR AS INT), record ->> 'pier', record ->> 'gate'
FROM landed_records
WHERE endpoint = 'flights'
