-- The responses that brought no records.
-- uses: judged_responses
SELECT response_id, endpoint, page, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    http_status, reason
FROM judged_responses
WHERE reason IS NOT NULL
