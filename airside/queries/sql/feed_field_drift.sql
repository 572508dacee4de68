-- The top-level fields of each endpoint's records.
-- uses: landed_records
WITH declared AS (
    SELECT 'flights' AS endpoint, column_name FROM (DESCRIBE raw_flights)
    UNION ALL SELECT 'airlines', column_name FROM (DESCRIBE raw_airlines)
    UNION ALL SELECT 'aircrafttypes', column_name FROM (DESCRIBE raw_aircraft_types)
    UNION ALL SELECT 'destinations', column_name FROM (DESCRIBE raw_destinations)
)
SELECT f.endpoint, field_name, column_name IS NOT NULL AS is_declared,
    count(*) AS record_count,
    count(record ->> field_name) AS filled_count,
    make_timestamp(epoch_us(min(fetched_at))) AS first_seen,
    make_timestamp(epoch_us(max(fetched_at))) AS last_seen
FROM (SELECT *, unnest(list_distinct(json_keys(record))) AS field_name FROM landed_records) f
LEFT JOIN declared d ON f.endpoint = d.endpoint AND field_name = column_name
GROUP BY ALL
