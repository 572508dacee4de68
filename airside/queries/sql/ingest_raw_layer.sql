-- What each raw table gains from the landed responses.
-- uses: judged_responses, landed_records
SELECT *, rows_before + rows_appended AS rows_after
FROM (
    SELECT endpoint,
        (SELECT count(*) FROM judged_responses r WHERE r.endpoint = t.endpoint) AS responses,
        (
            SELECT count(*) FROM judged_responses r WHERE r.endpoint = t.endpoint AND is_accepted
        ) AS accepted,
        rows_before,
        (SELECT count(*) FROM landed_records r WHERE r.endpoint = t.endpoint) AS rows_appended
    FROM (
        SELECT 'flights' AS endpoint, count(*) AS rows_before FROM raw_flights
        UNION ALL SELECT 'airlines', count(*) FROM raw_airlines
        UNION ALL SELECT 'aircrafttypes', count(*) FROM raw_aircraft_types
        UNION ALL SELECT 'destinations', count(*) FROM raw_destinations
    ) t
)
