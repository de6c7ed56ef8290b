-- Per-minute latency trend over (t - 30 min, t]; means rounded half up on their exact value (latencies are in cents).
WITH b AS (
  SELECT endpoint, date_trunc('minute', timestamp) AS minute,
         CAST((2 * sum(CAST(round(latency_ms * 100) AS HUGEINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_latency_ms,
         floor(quantile_cont(latency_ms, 0.95) * 100 + 0.5 + 1e-6) / 100 AS p95_latency_ms,
         count(*) AS requests
  FROM request_events WHERE timestamp > TIMESTAMPTZ '2026-03-09 14:00:00+00' - INTERVAL 30 MINUTE AND timestamp <= TIMESTAMPTZ '2026-03-09 14:00:00+00'
  GROUP BY 1, 2)
SELECT endpoint, minute, avg_latency_ms, p95_latency_ms, requests,
       CAST(row_number() OVER (PARTITION BY endpoint ORDER BY minute) AS INTEGER) AS position
FROM b
