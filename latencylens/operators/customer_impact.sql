WITH started AS (
  SELECT endpoint, started_at, max(incident_id) AS incident_id FROM incident_log GROUP BY endpoint, started_at
), spans AS (
  SELECT s.*, i.resolved_at, coalesce(2 * r.latency_before_ms, 100.0) AS slow_ms
  FROM started s
  JOIN (SELECT incident_id, min(resolved_at) AS resolved_at FROM incident_log GROUP BY incident_id) i USING (incident_id)
  LEFT JOIN (SELECT incident_id, max(latency_before_ms) AS latency_before_ms FROM regression_log GROUP BY incident_id) r
    USING (incident_id)
), hit AS (
  SELECT e.*, s.incident_id FROM request_events e
  ASOF JOIN spans s ON e.endpoint = s.endpoint AND e."timestamp" >= s.started_at
  WHERE (s.resolved_at IS NULL OR e."timestamp" < s.resolved_at) AND (e.status_code >= 500 OR e.latency_ms > s.slow_ms)
), users AS (
  SELECT user_id, count(*) AS hit_requests, count(*) FILTER (status_code >= 500) AS failed_requests,
         count(DISTINCT incident_id) AS incidents, list_sort(list(DISTINCT endpoint)) AS endpoints,
         min("timestamp") AS first_hit, max("timestamp") AS last_hit
  FROM hit GROUP BY user_id
)
SELECT *, row_number() OVER (ORDER BY hit_requests DESC, incidents DESC, user_id NULLS FIRST) AS impact_rank FROM users
