-- Recent three bucket means against the seven before them (or the first three).
WITH b AS (
  SELECT endpoint, date_trunc('minute', timestamp) AS minute, round(avg(db_query_count), 1) AS q
  FROM request_events WHERE timestamp > TIMESTAMPTZ '2026-03-09 14:00:00+00' - INTERVAL 30 MINUTE AND timestamp <= TIMESTAMPTZ '2026-03-09 14:00:00+00'
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY minute DESC) AS recency,
             row_number() OVER (PARTITION BY endpoint ORDER BY minute) AS position FROM b),
g AS (
  SELECT endpoint, CAST(count(*) AS INTEGER) AS buckets,
         avg(q) FILTER (WHERE recency <= 3) AS recent,
         CASE WHEN count(*) >= 10 THEN avg(q) FILTER (WHERE recency > 3 AND recency <= 10)
              ELSE avg(q) FILTER (WHERE position <= 3) END AS divisor
  FROM r GROUP BY endpoint)
SELECT endpoint, buckets, recent, divisor, recent / divisor AS ratio,
       CASE WHEN recent / divisor > 10 THEN 'n_plus_one' ELSE 'moderate' END AS pattern
FROM g WHERE buckets >= 2 AND divisor > 0
