-- The raw flights by the store that they belong in from December 2025 on.
WITH dated AS (
    SELECT id, scheduleDate,
        CASE WHEN regexp_full_match(scheduleDate, '\d{4}-\d\d-\d\d')
            THEN try_cast(scheduleDate AS DATE)
        END AS own_date
    FROM raw_flights
)
SELECT if(last_date < DATE '2025-12-01', 'archive', 'live') AS store, scheduleDate,
    count(*) AS row_count, count(DISTINCT id) AS flights
FROM (
    SELECT *, if(id IS NULL, own_date, max(own_date) OVER (PARTITION BY id)) AS last_date
    FROM dated
)
GROUP BY ALL
