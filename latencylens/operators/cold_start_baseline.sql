-- Default rows, for the as_of slot (00h, Monday = 0), of endpoints under 50 history events.
WITH c AS (SELECT endpoint, count(*) AS n FROM request_events WHERE timestamp >= TIMESTAMPTZ '2026-03-02 01:00:00+00' AND timestamp < TIMESTAMPTZ '2026-03-09 01:00:00+00' GROUP BY endpoint)
SELECT e.endpoint, 0 AS hour_of_day, 0 AS day_of_week, 50.0 AS avg_latency_ms, 100.0 AS p95_latency_ms,
       3.0 AS avg_query_count, CAST(0 AS BIGINT) AS sample_size, TIMESTAMPTZ '2026-03-09 00:30:00+00' AS last_updated
FROM (SELECT DISTINCT endpoint FROM request_events) e LEFT JOIN c USING (endpoint)
WHERE COALESCE(c.n, 0) < 50
