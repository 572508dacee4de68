-- Stored and landed flight rows with every value that follows from the row alone.
-- uses: flight_rows
WITH timed AS (
    SELECT * EXCLUDE (
            actualLandingTime, estimatedLandingTime, expectedTimeOnBelt, lastUpdatedAt,
            scheduleDateTime
        ),
        [
            CASE WHEN regexp_full_match(
                t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
            ) THEN make_timestamp(epoch_us(try_cast(
                if(regexp_matches(t, 'Z$|[+-]\d\d:\d\d$'), t, t || 'Z') AS TIMESTAMPTZ
            ))) END
            FOR t IN [
                lastUpdatedAt, scheduleDateTime, estimatedLandingTime, actualLandingTime,
                expectedTimeOnBelt
            ]
        ] AS instants,
        [
            s FOR s IN [
                ['SCH', 'Scheduled'], ['EXP', 'Expectation Updated'], ['AIR', 'Airborne'],
                ['ARR', 'Arrival'], ['LND', 'Landed'], ['DEP', 'Departed'], ['CNX', 'Cancelled'],
                ['BRD', 'Boarding'], ['GCH', 'Gate Changed'], ['GTD', 'Guaranteed Departure'],
                ['FIB', 'Filed But Not Active'], ['FIR', 'Flight In Radar']
            ] IF contains(flightStates, s[1])
        ] AS states,
        translate(destinations, '[]''', '') AS stop_text
    FROM flight_rows
),
decoded AS (
    SELECT id,
        strftime(instants[1], '%Y-%m-%d %H:%M') AS lastUpdatedAt,
        flightName, mainFlight, flightNumber, scheduleDate,
        CASE WHEN regexp_full_match(scheduleTime, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN left(scheduleTime, 5)
        END AS scheduleTime,
        strftime(instants[2], '%Y-%m-%d %H:%M') AS scheduleDateTime,
        flightDirection,
        CASE
            WHEN (flightDirection = 'A' OR regexp_matches(flightStates, 'ARR|LND'))
                AND flightDirection IS DISTINCT FROM 'D'
                AND NOT regexp_matches(coalesce(flightStates, ''), 'CNX|AIR|DEP|GTD|BRD|FIB|FIR')
            THEN concat(replace(stop_text, ', ', ' -> '), ' -> AMS')
            ELSE concat('AMS -> ', replace(stop_text, ', ', ' -> '))
        END AS destination_route,
        coalesce(array_to_string([s[1] FOR s IN states], ', '), '') AS PublicFlightStates_abbrev,
        coalesce(array_to_string([s[2] FOR s IN states], ', '), '') AS PublicFlightStates_exp,
        strftime(instants[3], '%Y-%m-%d %H:%M') AS estimatedLandingTime,
        strftime(instants[4], '%Y-%m-%d %H:%M') AS actualLandingTime,
        strftime(instants[5], '%Y-%m-%d %H:%M') AS expectedTimeOnBelt,
        terminal,
        'Belt ' || translate(belts, '[]''', '') AS baggageClaim,
        prefixIATA, prefixICAO, airlineCode, serviceType, iataMain, iataSub,
        isOperationalFlight, schemaVersion,
        CASE eu
            WHEN 'S' THEN 'In EU, Schengen area'
            WHEN 'E' THEN 'In EU, not in Schengen area'
            WHEN 'N' THEN 'Non-Schengen area'
            WHEN 'O' THEN 'Outside EU'
            ELSE 'Unknown EU or Schengen status'
        END AS IsIn_EU,
        visa AS Visa_Required,
        instants[1] AS updated_at,
        CASE WHEN regexp_full_match(scheduleDate, '\d{4}-\d\d-\d\d')
            THEN try_cast(scheduleDate AS DATE)
        END AS flight_date,
        string_split(nullif(stop_text, ''), ', ') AS stops,
        flightStates, is_landed
    FROM timed
)
SELECT *,
    coalesce(actualLandingTime, estimatedLandingTime, scheduleDateTime) AS flight_event_time,
    if(flightDirection = 'A', flight_event_time, scheduleDateTime) AS traffic_time,
    hour(traffic_time::TIMESTAMP)::INT AS traffic_hour,
    date_diff('minute', scheduleDateTime::TIMESTAMP, flight_event_time::TIMESTAMP)::INT
        AS delay_minutes,
    CASE
        WHEN contains(flightStates, 'CNX') THEN 'Cancelled'
        WHEN delay_minutes >= 40 THEN 'Late'
        WHEN delay_minutes >= 1 THEN 'Delayed'
        WHEN delay_minutes < 0 THEN 'Early'
        ELSE 'OnTime'
    END AS flight_punctuality_status,
    flight_punctuality_status IN ('Late', 'Delayed') AS is_behind,
    flight_punctuality_status = 'Cancelled' AS is_cancelled
FROM decoded
