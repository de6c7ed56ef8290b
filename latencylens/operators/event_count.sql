-- Events the hot window keeps: t - 30 min <= timestamp <= t.
SELECT count(*) AS events FROM request_events
WHERE timestamp >= TIMESTAMPTZ '2026-03-09 14:00:00+00' - INTERVAL 30 MINUTE AND timestamp <= TIMESTAMPTZ '2026-03-09 14:00:00+00'
