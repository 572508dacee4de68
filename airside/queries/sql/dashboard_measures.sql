-- Traffic and punctuality for each member of each dashboard's breakdowns.
-- uses: flights_star
SELECT cut[1] AS dashboard, cut[2] AS breakdown, cut[3] AS member,
    count(*) AS flight_count,
    count(*) FILTER (flightDirection = 'A') AS arrivals,
    count(*) FILTER (flightDirection = 'D') AS departures,
    count(*) FILTER (flight_punctuality_status IN ('Late', 'Delayed')) / count(*) AS delayed_share,
    count(*) FILTER (flight_punctuality_status = 'Late') / count(*) AS late_share,
    count(*) FILTER (flight_punctuality_status = 'Early') / count(*) AS early_share,
    count(*) FILTER (flight_punctuality_status = 'Cancelled') / count(*) AS cancelled_share,
    count(*) FILTER (Visa_Required) / count(*) AS visa_share,
    avg(delay_minutes) AS avg_delay_min,
    max(delay_minutes) AS max_delay_min,
    avg(congestion_index) AS avg_congestion,
    count(*) / (SELECT count(*) FROM raw_flights) AS traffic_share
FROM (
    SELECT *, unnest([
        ['punctuality', 'total', 'all'],
        ['punctuality', 'status', flight_punctuality_status],
        ['punctuality', 'weekday', CASE WHEN regexp_full_match(scheduleDate, '\d{4}-\d\d-\d\d')
            THEN isodow(try_cast(scheduleDate AS DATE))::VARCHAR
        END],
        ['congestion', 'date', scheduleDate],
        ['congestion', 'hour', traffic_hour::VARCHAR],
        ['congestion', 'terminal', terminal::VARCHAR],
        ['carriers', 'airline', airline_name],
        ['carriers', 'aircraft', aircraft_description],
        ['carriers', 'service_type', serviceType],
        ['destinations', 'country', country],
        ['destinations', 'airport', destination_name],
        ['destinations', 'border_class', IsIn_EU]
    ]) AS cut
    FROM flights_star
)
GROUP BY 1, 2, 3
