-- Every object in the list of an accepted response, with its place there.
-- uses: judged_responses
SELECT *
FROM (
    SELECT endpoint, response_id, fetched_at,
        generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS record
    FROM judged_responses
    WHERE is_accepted
)
WHERE json_type(record) = 'OBJECT'
