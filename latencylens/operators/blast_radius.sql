-- Other endpoints whose 3 min mean exceeds twice their 20 min mean at each incident's start.
WITH w AS (
  SELECT i.incident_id, e.endpoint,
         COALESCE(avg(e.latency_ms) FILTER (WHERE e.status_code < 500 AND e.timestamp > i.started_at - INTERVAL 3 MINUTE), 0.0) AS m3,
         COALESCE(avg(e.latency_ms) FILTER (WHERE e.status_code < 500 AND e.timestamp > i.started_at - INTERVAL 20 MINUTE), 0.0) AS m20
  FROM incident_log i JOIN request_events e
    ON e.endpoint <> i.endpoint AND e.timestamp > i.started_at - INTERVAL 30 MINUTE AND e.timestamp <= i.started_at
  GROUP BY 1, 2),
s AS (SELECT incident_id, list_sort(list(endpoint)) AS slowed FROM w WHERE m20 > 0 AND m3 > 2 * m20 GROUP BY 1)
SELECT i.incident_id, CAST(COALESCE(len(s.slowed), 0) AS INTEGER) AS slowed_count,
       COALESCE(len(s.slowed), 0) > 0 AS all_endpoints_affected,
       COALESCE(s.slowed, CAST([] AS VARCHAR[])) AS slowed_endpoints
FROM incident_log i LEFT JOIN s USING (incident_id)
