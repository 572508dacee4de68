-- Arriving aircraft per day, terminal and border class.
-- uses: movements
SELECT traffic_time[:10]::DATE AS traffic_date, terminal, IsIn_EU, count(*) AS arrivals,
    count(*) FILTER (Visa_Required) AS visa_arrivals,
    count(*) FILTER (Visa_Required IS NULL) AS visa_unknown,
    count(*) / sum(count(*)) OVER (PARTITION BY traffic_date, terminal) AS terminal_share
FROM movements
WHERE flightDirection = 'A'
GROUP BY 1, 2, 3
