-- Per-minute query-count trend over (t - 30 min, t].
WITH b AS (
  SELECT endpoint, date_trunc('minute', timestamp) AS minute,
         round(avg(db_query_count), 1) AS avg_query_count,
         max(db_query_count) AS max_query_count
  FROM request_events WHERE timestamp > TIMESTAMPTZ '2026-03-09 14:00:00+00' - INTERVAL 30 MINUTE AND timestamp <= TIMESTAMPTZ '2026-03-09 14:00:00+00'
  GROUP BY 1, 2)
SELECT endpoint, minute, avg_query_count, max_query_count,
       CAST(row_number() OVER (PARTITION BY endpoint ORDER BY minute) AS INTEGER) AS position
FROM b
