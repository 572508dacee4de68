-- How far each watched input of the landed rows has moved from that of the stored rows.
-- uses: all_sightings
WITH counts AS (
    SELECT input_name, value,
        count(*) FILTER (NOT is_landed) AS known,
        count(*) FILTER (is_landed) AS recent
    FROM (
        SELECT is_landed,
            COLUMNS('^(traffic_hour|airlineCode|flightDirection|terminal|serviceType)$')::VARCHAR
        FROM all_sightings
    ) UNPIVOT INCLUDE NULLS (value FOR input_name IN (COLUMNS(* EXCLUDE is_landed)))
    GROUP BY ALL
),
shares AS (
    SELECT *,
        (known + 0.5) / sum(known + 0.5) OVER (PARTITION BY input_name) AS known_share,
        (recent + 0.5) / sum(recent + 0.5) OVER (PARTITION BY input_name) AS recent_share
    FROM counts
)
SELECT input_name,
    sum(known)::BIGINT AS known_rows,
    sum(recent)::BIGINT AS recent_rows,
    sum((recent_share - known_share) * ln(recent_share / known_share)) AS stability_index,
    sum(if(known = 0, recent, 0)) / sum(recent) AS unseen_share
FROM shares
GROUP BY input_name
HAVING known_rows > 0 AND recent_rows > 0
