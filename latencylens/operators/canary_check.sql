-- Per probe run: mean latency of answered probes, error rate and verdict.
WITH g AS (
  SELECT run_id, count(*) AS probes, count(latency_ms) AS answered, avg(latency_ms) AS avg_latency_ms,
         count(*) FILTER (WHERE latency_ms IS NULL OR status_code >= 500) AS errors
  FROM canary_probes GROUP BY run_id)
SELECT run_id, probes, answered, avg_latency_ms, errors, errors / probes AS error_rate,
       answered > 0 AND COALESCE(avg_latency_ms < 200, false) AND errors / probes < 0.05 AS passed
FROM g
