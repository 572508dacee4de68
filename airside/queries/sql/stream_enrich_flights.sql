-- Streaming ends at the same table as rebuilding.
-- uses: enrich_flights
SELECT * FROM enrich_flights
