-- The stored flight rows that have a fault.
SELECT id, lastUpdatedAt,
    list_sort(
        [
            t[1] FOR t IN [
                ['actualLandingTime', actualLandingTime],
                ['estimatedLandingTime', estimatedLandingTime],
                ['expectedTimeOnBelt', expectedTimeOnBelt],
                ['lastUpdatedAt', lastUpdatedAt],
                ['scheduleDateTime', scheduleDateTime]
            ] IF t[2] IS NOT NULL AND (
                try_cast(t[2] AS TIMESTAMPTZ) IS NULL OR NOT regexp_full_match(
                    t[2], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
                )
            )
        ]
        || if(id IS NULL, ['id'], [])
        || if(
            scheduleDate <> coalesce(try_cast(scheduleDate AS DATE)::VARCHAR, scheduleDate || '?'),
            ['scheduleDate'], []
        )
        || if(
            NOT regexp_full_match(scheduleTime, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
            ['scheduleTime'], []
        )
    ) AS faults
FROM raw_flights
WHERE len(faults) > 0
