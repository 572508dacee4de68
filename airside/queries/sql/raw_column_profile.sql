-- Quality figures for every column of the raw tables.
WITH flights AS (
    SELECT * EXCLUDE (baggageClaim, publicFlightState, route),
        baggageClaim['belts'] AS "baggageClaim.belts",
        publicFlightState['flightStates'] AS "publicFlightState.flightStates",
        route['destinations'] AS "route.destinations",
        route['eu'] AS "route.eu",
        route['visa'] AS "route.visa"
    FROM raw_flights
),
cells AS (
    SELECT 'raw_flights' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM flights)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_airlines', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_airlines)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_aircraft_types', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_aircraft_types)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_destinations', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_destinations)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (regexp_full_match(value, '[ \t]*')) AS blank_count,
    count(*) FILTER (regexp_matches(value, '^[ \t]|[ \t]$') AND regexp_matches(value, '[^ \t]'))
        AS padded_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INT AS max_length
FROM cells
GROUP BY ALL
