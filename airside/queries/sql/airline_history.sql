-- The versions of each airline across the catalog polls.
-- uses: landed_records
WITH polls AS (
    SELECT try_cast((record -> 'nvls')::VARCHAR AS BIGINT) AS nvls,
        [record ->> 'iata', record ->> 'icao', record ->> 'publicName'] AS airline,
        make_timestamp(epoch_us(fetched_at)) AS fetched,
        row_number() OVER (ORDER BY fetched_at, response_id, record_no) AS place
    FROM landed_records
    WHERE endpoint = 'airlines' AND nvls IS NOT NULL
),
numbered AS (
    SELECT *, (sum(differs::INT) OVER (PARTITION BY nvls ORDER BY place))::INT AS version_no
    FROM (
        SELECT *,
            airline IS DISTINCT FROM lag(airline) OVER (PARTITION BY nvls ORDER BY place) AS differs
        FROM polls
    )
)
SELECT nvls, version_no, airline[1] AS iata, airline[2] AS icao, airline[3] AS publicName,
    min(fetched) AS valid_from,
    lead(min(fetched)) OVER (PARTITION BY nvls ORDER BY version_no) AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY nvls, version_no, airline
