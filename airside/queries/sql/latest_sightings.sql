-- The newest stored row of each flight.
-- uses: ranked_sightings
SELECT * EXCLUDE (place, is_landed)
FROM ranked_sightings
WHERE NOT is_landed
QUALIFY place = min(place) OVER (PARTITION BY id)
