-- Each flight's spells of unchanged state.
-- uses: sightings
WITH updates AS (
    SELECT id, updated_at, max(PublicFlightStates_abbrev) AS flight_state,
        flight_state IS DISTINCT FROM lag(flight_state) OVER (PARTITION BY id ORDER BY updated_at)
            AS differs
    FROM sightings
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY id, updated_at
)
SELECT id, spell_no, flight_state, min(updated_at) AS valid_from,
    lead(min(updated_at)) OVER (PARTITION BY id ORDER BY spell_no) AS valid_to, count(*) AS updates
FROM (
    SELECT *, (sum(differs::INT) OVER (PARTITION BY id ORDER BY updated_at))::INT AS spell_no
    FROM updates
)
GROUP BY id, spell_no, flight_state
