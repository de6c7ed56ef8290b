-- Mean of the rounded means of the three newest non-empty minute buckets.
WITH b AS (
  SELECT endpoint, date_trunc('minute', timestamp) AS minute, round(avg(db_query_count), 1) AS q
  FROM request_events WHERE timestamp > TIMESTAMPTZ '2026-03-09 14:00:00+00' - INTERVAL 30 MINUTE AND timestamp <= TIMESTAMPTZ '2026-03-09 14:00:00+00'
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY minute DESC) AS recency FROM b)
SELECT endpoint, avg(q) AS avg_query_count, CAST(count(*) AS INTEGER) AS buckets_used
FROM r WHERE recency <= 3 GROUP BY endpoint
