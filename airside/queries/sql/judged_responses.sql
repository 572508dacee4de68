-- Every response with its list of items and, if it brought no records, the reason.
SELECT * EXCLUDE (document),
    http_status < 400 AND items IS NOT NULL AS is_accepted,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN envelope_key IS NULL THEN 'unknown_endpoint'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN items IS NULL THEN 'missing_key'
        WHEN len(items) = 0 THEN 'no_data'
    END AS reason
FROM (
    SELECT * EXCLUDE (body),
        CASE WHEN json_valid(body) THEN body::JSON END AS document,
        CASE
            WHEN endpoint = 'aircrafttypes' THEN 'aircraftTypes'
            WHEN endpoint IN ('flights', 'airlines', 'destinations') THEN endpoint
        END AS envelope_key,
        CASE WHEN json_type(json_extract(document, envelope_key)) = 'ARRAY'
            THEN json_extract(json_extract(document, envelope_key), '$[*]')
        END AS items
    FROM api_responses
)
