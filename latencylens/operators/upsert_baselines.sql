-- Refresh at 2026-03-08 00:30 UTC, then the 2026-03-09 00:30 refresh upserted into it.
WITH h AS (
  SELECT endpoint, timestamp, hour(timezone('UTC', timestamp)) AS hour_of_day,
         isodow(timezone('UTC', timestamp)) - 1 AS day_of_week, latency_ms, db_query_count
  FROM request_events),
runs AS (
  SELECT * FROM (VALUES
    (TIMESTAMPTZ '2026-03-08 00:30:00+00', TIMESTAMPTZ '2026-03-01 01:00:00+00', TIMESTAMPTZ '2026-03-08 01:00:00+00', 0, 6),
    (TIMESTAMPTZ '2026-03-09 00:30:00+00', TIMESTAMPTZ '2026-03-02 01:00:00+00', TIMESTAMPTZ '2026-03-09 01:00:00+00', 0, 0)
  ) v(as_of, lo, hi, as_of_hour, as_of_dow)),
hist AS (SELECT r.as_of, h.* FROM runs r JOIN h ON h.timestamp >= r.lo AND h.timestamp < r.hi),
counts AS (SELECT as_of, endpoint, count(*) AS n FROM hist GROUP BY 1, 2),
ranked AS (
  SELECT hist.*, row_number() OVER (PARTITION BY as_of, endpoint, hour_of_day, day_of_week ORDER BY latency_ms) - 1 AS idx,
         count(*) OVER (PARTITION BY as_of, endpoint, hour_of_day, day_of_week) AS slot_n
  FROM hist JOIN counts USING (as_of, endpoint) WHERE counts.n >= 50),
learned AS (
  SELECT as_of, endpoint, CAST(hour_of_day AS INTEGER) AS hour_of_day, CAST(day_of_week AS INTEGER) AS day_of_week,
         avg(latency_ms) AS avg_latency_ms, max(latency_ms) FILTER (WHERE idx = floor(0.95 * slot_n)) AS p95_latency_ms,
         avg(db_query_count) AS avg_query_count, count(*) AS sample_size, as_of AS last_updated
  FROM ranked GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5),
thin AS (
  SELECT r.as_of, e.endpoint, r.as_of_hour AS hour_of_day, r.as_of_dow AS day_of_week, 50.0 AS avg_latency_ms,
         100.0 AS p95_latency_ms, 3.0 AS avg_query_count, CAST(0 AS BIGINT) AS sample_size, r.as_of AS last_updated
  FROM runs r CROSS JOIN (SELECT DISTINCT endpoint FROM request_events) e
  LEFT JOIN counts c ON c.as_of = r.as_of AND c.endpoint = e.endpoint
  WHERE COALESCE(c.n, 0) < 50),
allrows AS (SELECT * FROM learned UNION ALL SELECT * FROM thin),
upd AS (SELECT * FROM allrows WHERE as_of = TIMESTAMPTZ '2026-03-09 00:30:00+00'),
prior AS (SELECT * FROM allrows WHERE as_of = TIMESTAMPTZ '2026-03-08 00:30:00+00')
SELECT endpoint, hour_of_day, day_of_week, avg_latency_ms, p95_latency_ms, avg_query_count, sample_size, last_updated FROM upd
UNION ALL
SELECT p.endpoint, p.hour_of_day, p.day_of_week, p.avg_latency_ms, p.p95_latency_ms, p.avg_query_count, p.sample_size, p.last_updated
FROM prior p ANTI JOIN upd u ON u.endpoint = p.endpoint AND u.hour_of_day = p.hour_of_day AND u.day_of_week = p.day_of_week
