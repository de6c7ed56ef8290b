-- Commits whose queries per request exceed ten times the endpoint's other commits.
WITH c AS (
  SELECT endpoint, commit_sha, count(*) AS requests, avg(db_query_count) AS avg_query_count
  FROM request_events GROUP BY 1, 2),
o AS (
  SELECT c.endpoint, c.commit_sha, avg(e.db_query_count) AS other_avg_query_count
  FROM c JOIN request_events e ON e.endpoint = c.endpoint AND e.commit_sha <> c.commit_sha
  GROUP BY 1, 2)
SELECT c.endpoint, c.commit_sha, c.requests, c.avg_query_count, o.other_avg_query_count,
       c.avg_query_count / o.other_avg_query_count AS query_ratio
FROM c JOIN o USING (endpoint, commit_sha)
WHERE o.other_avg_query_count > 0 AND c.avg_query_count / o.other_avg_query_count > 10
