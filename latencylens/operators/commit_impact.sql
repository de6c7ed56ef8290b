-- Per endpoint and commit: levels against the endpoint's other commits.
WITH c AS (
  SELECT endpoint, commit_sha, count(*) AS requests, avg(latency_ms) AS avg_latency_ms,
         avg(db_query_count) AS avg_query_count,
         count(*) FILTER (WHERE status_code >= 500) / count(*) AS error_rate
  FROM request_events GROUP BY 1, 2),
o AS (
  SELECT c.endpoint, c.commit_sha, avg(e.latency_ms) AS other_avg_latency_ms
  FROM c JOIN request_events e ON e.endpoint = c.endpoint AND e.commit_sha <> c.commit_sha
  GROUP BY 1, 2)
SELECT c.*, o.other_avg_latency_ms,
       CASE WHEN o.other_avg_latency_ms <> 0 THEN c.avg_latency_ms / o.other_avg_latency_ms END AS latency_ratio
FROM c LEFT JOIN o USING (endpoint, commit_sha)
