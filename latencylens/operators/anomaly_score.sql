-- Score at t against the default baseline (50 ms, 3 queries).
WITH lat AS (
  SELECT endpoint, avg(latency_ms) FILTER (WHERE status_code < 500) AS latency_ms
  FROM request_events WHERE timestamp > TIMESTAMPTZ '2026-03-09 14:00:00+00' - INTERVAL 3 MINUTE AND timestamp <= TIMESTAMPTZ '2026-03-09 14:00:00+00'
  GROUP BY endpoint),
b AS (
  SELECT endpoint, date_trunc('minute', timestamp) AS minute, round(avg(db_query_count), 1) AS q
  FROM request_events WHERE timestamp > TIMESTAMPTZ '2026-03-09 14:00:00+00' - INTERVAL 30 MINUTE AND timestamp <= TIMESTAMPTZ '2026-03-09 14:00:00+00' GROUP BY 1, 2),
q AS (SELECT endpoint, avg(q) AS query_count FROM (
        SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY minute DESC) AS recency FROM b)
      WHERE recency <= 3 GROUP BY endpoint)
SELECT lat.endpoint, lat.latency_ms, q.query_count,
       greatest(lat.latency_ms / 50.0, q.query_count / 3.0) AS score,
       greatest(lat.latency_ms / 50.0, q.query_count / 3.0) > 3.0 AS anomalous
FROM lat JOIN q USING (endpoint)
WHERE lat.latency_ms IS NOT NULL AND lat.latency_ms <> 0
