-- Each movement with the movements within half an hour of it.
-- uses: movements
SELECT id, terminal, traffic_time,
    count(*) OVER (
        ORDER BY traffic_time::TIMESTAMP
        RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING
    ) AS airport_load,
    count(*) OVER (
        PARTITION BY terminal ORDER BY traffic_time::TIMESTAMP
        RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING
    ) AS terminal_load
FROM movements
