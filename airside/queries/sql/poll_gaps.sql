-- The runs of 12-minute slots without an accepted response.
-- uses: judged_responses
WITH slotted AS (
    SELECT endpoint, is_accepted,
        time_bucket(INTERVAL 12 MINUTE, make_timestamp(epoch_us(fetched_at))) AS slot
    FROM judged_responses
)
SELECT *, date_diff('minute', gap_start, gap_end) // 12 AS missed_polls,
    (
        SELECT count(*) FROM slotted s
        WHERE s.endpoint = g.endpoint AND slot >= gap_start AND slot < gap_end
    ) AS failed_responses
FROM (
    SELECT endpoint, slot + INTERVAL 12 MINUTE AS gap_start,
        lead(slot) OVER (PARTITION BY endpoint ORDER BY slot) AS gap_end
    FROM slotted
    WHERE is_accepted
) g
WHERE gap_end > gap_start
