-- The distinct rows of the three curated dimensions.
-- uses: enrich_destinations
SELECT *, count(*) AS copies
FROM (
    SELECT 'airlines' AS dimension, * FROM raw_airlines
    UNION ALL BY NAME SELECT 'aircraft_types' AS dimension, * FROM raw_aircraft_types
    UNION ALL BY NAME SELECT 'destinations' AS dimension, * FROM enrich_destinations
)
GROUP BY ALL
