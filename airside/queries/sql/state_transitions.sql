-- The moves from each spell of a flight to its next.
-- uses: flight_state_history
SELECT a.flight_state AS from_state, b.flight_state AS to_state, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.flight_state) AS share,
    avg(epoch(a.valid_to - a.valid_from) / 60) AS avg_minutes
FROM flight_state_history a
JOIN flight_state_history b ON a.id = b.id AND a.spell_no + 1 = b.spell_no
GROUP BY 1, 2
