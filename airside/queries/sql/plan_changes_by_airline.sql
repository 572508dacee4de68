-- Per airline, the flights whose sightings disagree about the plan.
-- uses: sightings, latest_sightings
SELECT airlineCode,
    count(*) AS flights,
    count(*) FILTER (schedules > 1) AS rescheduled,
    count(*) FILTER (terminals > 1) AS moved_terminal,
    count(*) FILTER (families > 1 OR variants > 1) AS swapped_aircraft,
    count(*) FILTER (was_cancelled AND NOT is_cancelled) AS reinstated
FROM latest_sightings
JOIN (
    SELECT id,
        count(DISTINCT scheduleDateTime) AS schedules,
        count(DISTINCT terminal) AS terminals,
        count(DISTINCT iataMain) AS families,
        count(DISTINCT iataSub) AS variants,
        bool_or(is_cancelled) AS was_cancelled
    FROM sightings
    GROUP BY id
) USING (id)
GROUP BY airlineCode
