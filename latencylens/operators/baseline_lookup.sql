-- Baseline of each endpoint for the slot of t = 2026-03-09 14:00 (hour 14, Monday = 0), else the default.
WITH b AS (
SELECT * FROM (
WITH h AS (
  SELECT endpoint, hour(timezone('UTC', timestamp)) AS hour_of_day,
         isodow(timezone('UTC', timestamp)) - 1 AS day_of_week, latency_ms, db_query_count
  FROM request_events WHERE timestamp >= TIMESTAMPTZ '2026-03-02 01:00:00+00' AND timestamp < TIMESTAMPTZ '2026-03-09 01:00:00+00'),
e AS (SELECT endpoint FROM h GROUP BY endpoint HAVING count(*) >= 50),
r AS (SELECT *, row_number() OVER (PARTITION BY endpoint, hour_of_day, day_of_week ORDER BY latency_ms) - 1 AS idx,
             count(*) OVER (PARTITION BY endpoint, hour_of_day, day_of_week) AS n
      FROM h WHERE endpoint IN (SELECT endpoint FROM e))
SELECT endpoint, CAST(hour_of_day AS INTEGER) AS hour_of_day, CAST(day_of_week AS INTEGER) AS day_of_week,
       avg(latency_ms) AS avg_latency_ms,
       max(latency_ms) FILTER (WHERE idx = floor(0.95 * n)) AS p95_latency_ms,
       avg(db_query_count) AS avg_query_count, count(*) AS sample_size,
       TIMESTAMPTZ '2026-03-09 00:30:00+00' AS last_updated
FROM r GROUP BY 1, 2, 3 HAVING count(*) >= 5
) UNION ALL SELECT * FROM (
WITH c AS (SELECT endpoint, count(*) AS n FROM request_events WHERE timestamp >= TIMESTAMPTZ '2026-03-02 01:00:00+00' AND timestamp < TIMESTAMPTZ '2026-03-09 01:00:00+00' GROUP BY endpoint)
SELECT e.endpoint, 0 AS hour_of_day, 0 AS day_of_week, 50.0 AS avg_latency_ms, 100.0 AS p95_latency_ms,
       3.0 AS avg_query_count, CAST(0 AS BIGINT) AS sample_size, TIMESTAMPTZ '2026-03-09 00:30:00+00' AS last_updated
FROM (SELECT DISTINCT endpoint FROM request_events) e LEFT JOIN c USING (endpoint)
WHERE COALESCE(c.n, 0) < 50
)
)
SELECT e.endpoint,
       COALESCE(b.avg_latency_ms, 50.0) AS avg_latency_ms, COALESCE(b.p95_latency_ms, 100.0) AS p95_latency_ms,
       COALESCE(b.avg_query_count, 3.0) AS avg_query_count, COALESCE(b.sample_size, 0) AS sample_size,
       b.endpoint IS NULL AS is_default
FROM (SELECT DISTINCT endpoint FROM request_events) e
LEFT JOIN b ON b.endpoint = e.endpoint AND b.hour_of_day = 14 AND b.day_of_week = 0
