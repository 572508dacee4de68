-- Movements per hour against the busiest hour of the local day.
-- uses: movements
SELECT *, movements / max(movements) OVER (PARTITION BY local_date) AS congestion_index
FROM (
    SELECT hour_start,
        timezone('Europe/Brussels', timezone('UTC', hour_start))::DATE AS local_date,
        hour(timezone('Europe/Brussels', timezone('UTC', hour_start)))::INT AS local_hour,
        count(*) AS movements,
        count(*) FILTER (flightDirection = 'A') AS arrivals,
        count(*) FILTER (flightDirection = 'D') AS departures
    FROM (SELECT *, date_trunc('hour', traffic_time::TIMESTAMP) AS hour_start FROM movements)
    GROUP BY 1, 2, 3
)
