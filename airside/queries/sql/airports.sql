-- One cleaned row per airport.
-- uses: enrich_destinations
SELECT DISTINCT ON (iata) *
FROM enrich_destinations
WHERE iata IS NOT NULL
ORDER BY iata, country, publicName_english, publicName_dutch
