-- One row per aircraft type.
SELECT DISTINCT ON (iataMain, iataSub) *
FROM raw_aircraft_types
ORDER BY iataMain, iataSub, longDescription, shortDescription
