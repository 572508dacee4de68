-- The stored flight rows with every value that follows from the row alone.
-- uses: all_sightings
SELECT * EXCLUDE (is_landed) FROM all_sightings WHERE NOT is_landed
