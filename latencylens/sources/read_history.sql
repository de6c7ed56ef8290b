-- Archived events of the 168 clock hours up to the hour of 2026-03-09 00:30 UTC.
SELECT * FROM request_events
WHERE timestamp >= TIMESTAMPTZ '2026-03-02 01:00:00+00' AND timestamp < TIMESTAMPTZ '2026-03-09 01:00:00+00'
