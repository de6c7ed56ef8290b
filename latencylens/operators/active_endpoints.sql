-- Endpoints with a request in (t - 30 min, t].
SELECT endpoint, count(*) AS requests FROM request_events WHERE timestamp > TIMESTAMPTZ '2026-03-09 14:00:00+00' - INTERVAL 30 MINUTE AND timestamp <= TIMESTAMPTZ '2026-03-09 14:00:00+00' GROUP BY endpoint
