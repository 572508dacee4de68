-- Every stop of every stored flight row with its airport.
-- uses: airports
SELECT s.*, country, publicName_english, publicName_dutch, iata IS NOT NULL AS is_matched
FROM (
    SELECT id, lastUpdatedAt, flightDirection,
        generate_subscripts(stops, 1)::INT AS stop_no, unnest(coalesce(stops, [NULL])) AS stop_code
    FROM (
        SELECT *,
            string_split(nullif(translate(route['destinations'], '[]''', ''), ''), ', ') AS stops
        FROM raw_flights
    )
) s LEFT JOIN airports ON stop_code = iata
