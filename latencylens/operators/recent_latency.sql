-- Mean non-5xx latency per endpoint over (t - 3 min, t], t = 2026-03-09 14:00 UTC.
SELECT endpoint,
       COALESCE(AVG(latency_ms) FILTER (WHERE status_code < 500), 0.0) AS avg_latency_ms,
       COUNT(*) FILTER (WHERE status_code < 500) AS ok_requests
FROM request_events
WHERE timestamp > TIMESTAMPTZ '2026-03-09 14:00:00+00' - INTERVAL 3 MINUTE AND timestamp <= TIMESTAMPTZ '2026-03-09 14:00:00+00'
GROUP BY endpoint
