-- The landed flight records with nested values opened.
-- uses: stream_ingest_flights
SELECT * EXCLUDE (response_id, record_no) FROM stream_ingest_flights
