-- Every stored flight row with its aircraft type.
-- uses: typed_flights, aircraft_types
SELECT id, lastUpdatedAt, f.iataMain, f.iataSub, longDescription, shortDescription,
    a.iataMain IS NOT NULL AS is_matched
FROM typed_flights f LEFT JOIN aircraft_types a ON f.iataMain = a.iataMain AND f.iataSub = a.iataSub
