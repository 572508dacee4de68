-- An export reads back as the table that was exported.
-- uses: flights_star
SELECT * FROM flights_star
