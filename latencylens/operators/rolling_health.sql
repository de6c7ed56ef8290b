-- Band from the mean of each endpoint's last 20 latencies up to t.
WITH r AS (
  SELECT endpoint, latency_ms,
         row_number() OVER (PARTITION BY endpoint ORDER BY timestamp DESC, latency_ms DESC) AS rn
  FROM request_events WHERE timestamp <= TIMESTAMPTZ '2026-03-09 14:00:00+00'),
g AS (SELECT endpoint, avg(latency_ms) AS avg_latency_ms, CAST(count(*) AS INTEGER) AS samples
      FROM r WHERE rn <= 20 GROUP BY endpoint)
SELECT endpoint, avg_latency_ms, samples,
       CASE WHEN avg_latency_ms < 50 THEN 'ok' WHEN avg_latency_ms < 200 THEN 'warning' ELSE 'critical' END AS band
FROM g
