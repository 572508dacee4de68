-- The records and the new flight versions of each day of fetching.
-- uses: landed_records, sightings
WITH fetches AS (
    SELECT record ->> 'id' AS id, record ->> 'lastUpdatedAt' AS t,
        make_timestamp(epoch_us(fetched_at)) AS fetched,
        CASE WHEN regexp_full_match(
            t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
        ) THEN make_timestamp(epoch_us(try_cast(
            if(regexp_matches(t, 'Z$|[+-]\d\d:\d\d$'), t, t || 'Z') AS TIMESTAMPTZ
        ))) END AS updated_at
    FROM landed_records
    WHERE endpoint = 'flights'
),
new_versions AS (
    SELECT min(fetched)::DATE AS fetch_date, epoch(min(fetched) - updated_at) AS lag
    FROM fetches ANTI JOIN sightings USING (id, updated_at)
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY id, updated_at
)
SELECT fetch_date, record_count, count(lag) AS new_versions,
    count(*) FILTER (lag > 720) AS late_versions, avg(lag) AS avg_lag_s, max(lag) AS max_lag_s
FROM (SELECT fetched::DATE AS fetch_date, count(*) AS record_count FROM fetches GROUP BY 1)
LEFT JOIN new_versions USING (fetch_date)
GROUP BY ALL
