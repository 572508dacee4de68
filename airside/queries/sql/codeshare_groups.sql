-- Every flight with the least id and the number of the flights it can reach by shared names.
-- uses: latest_sightings
WITH RECURSIVE names AS (
    SELECT id, scheduleDate, unnest(list_distinct([flightName, mainFlight])) AS name
    FROM latest_sightings
),
links AS (
    SELECT DISTINCT a.id, b.id AS other FROM names a JOIN names b USING (scheduleDate, name)
),
reach AS (
    SELECT id, id AS other FROM latest_sightings
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id
)
SELECT id, scheduleDate, flightName, min(other) AS group_id, count(*) AS group_size
FROM latest_sightings JOIN reach USING (id)
GROUP BY ALL
