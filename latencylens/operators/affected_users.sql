-- Users with a request slower than 100 ms in (t - 10 min, t].
SELECT endpoint, user_id, count(*) AS slow_requests
FROM request_events
WHERE timestamp > TIMESTAMPTZ '2026-03-09 14:00:00+00' - INTERVAL 10 MINUTE AND timestamp <= TIMESTAMPTZ '2026-03-09 14:00:00+00' AND latency_ms > 100.0
GROUP BY endpoint, user_id
