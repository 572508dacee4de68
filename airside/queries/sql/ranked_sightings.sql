-- Each flight's stored and landed rows, numbered from the newest. A stored row wins a full tie.
-- uses: all_sightings
SELECT *,
    row_number() OVER (
        PARTITION BY id
        ORDER BY updated_at DESC, actualLandingTime DESC, airlineCode DESC, baggageClaim DESC,
            destination_route DESC, estimatedLandingTime DESC, expectedTimeOnBelt DESC,
            flightDirection DESC, flightName DESC, flightNumber DESC, iataMain DESC, iataSub DESC,
            IsIn_EU DESC, isOperationalFlight DESC, lastUpdatedAt DESC, mainFlight DESC,
            prefixIATA DESC, prefixICAO DESC, PublicFlightStates_abbrev DESC,
            PublicFlightStates_exp DESC, scheduleDate DESC, scheduleDateTime DESC,
            scheduleTime DESC, schemaVersion DESC, serviceType DESC, terminal DESC,
            Visa_Required DESC, is_landed
    ) AS place
FROM all_sightings
WHERE id IS NOT NULL
