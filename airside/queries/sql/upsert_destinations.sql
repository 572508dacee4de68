-- The airport table once the landed records are merged in.
-- uses: airports, landed_records
WITH last_fetched AS (
    SELECT DISTINCT ON (iata)
        upper(trim(record ->> 'iata', ' ')) AS iata,
        CASE trim(record ->> 'country', ' ')
            WHEN 'French Polynes' THEN 'French Polynesia'
            WHEN 'Surinam' THEN 'Suriname'
            WHEN 'United Arab Emirates (the)United Arab Emirates (the)' THEN 'United Arab Emirates'
            ELSE trim(record ->> 'country', ' ')
        END AS country,
        trim(record ->> '$.publicName.dutch', ' ') AS publicName_dutch,
        trim(record ->> '$.publicName.english', ' ') AS publicName_english
    FROM landed_records
    WHERE endpoint = 'destinations' AND iata IS NOT NULL
    ORDER BY iata, fetched_at DESC, response_id DESC, record_no DESC
)
SELECT l.*,
    CASE
        WHEN a.iata IS NULL THEN 'inserted'
        WHEN l.country IS DISTINCT FROM a.country
            OR l.publicName_dutch IS DISTINCT FROM a.publicName_dutch
            OR l.publicName_english IS DISTINCT FROM a.publicName_english THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM last_fetched l LEFT JOIN airports a ON l.iata = a.iata
UNION ALL BY NAME
SELECT *, 'unchanged' AS merge_action FROM airports ANTI JOIN last_fetched USING (iata)
