-- Incident table with recovered incidents marked resolved by their first passing check.
WITH d AS (
  SELECT incident_id, arg_min(endpoint, (deployed_at, baseline_latency_ms)) AS endpoint,
         min(deployed_at) AS deployed_at, arg_min(baseline_latency_ms, (deployed_at, baseline_latency_ms)) AS baseline
  FROM fix_deploys WHERE succeeded GROUP BY incident_id),
c AS (SELECT d.*, j, d.deployed_at + j * INTERVAL 10 SECOND AS check_at FROM d, range(1, 31) r(j)),
r AS (
  SELECT c.incident_id, c.j, c.check_at, c.baseline, c.deployed_at,
         COALESCE(avg(e.latency_ms), 0.0) AS reading
  FROM c LEFT JOIN request_events e ON e.endpoint = c.endpoint AND e.status_code < 500
       AND e.timestamp > c.check_at - INTERVAL 2 MINUTE AND e.timestamp <= c.check_at
  GROUP BY ALL),
p AS (SELECT incident_id, arg_min(check_at, j) AS check_at, arg_min(deployed_at, j) AS deployed_at
      FROM r WHERE reading > 0 AND reading <= baseline * 1.3 GROUP BY incident_id)
SELECT l.incident_id, l.endpoint, l.started_at,
       CASE WHEN p.incident_id IS NULL THEN l.resolved_at ELSE p.check_at END AS resolved_at,
       l.root_cause,
       CASE WHEN p.incident_id IS NULL THEN l.fix_applied ELSE 'auto-deployed' END AS fix_applied,
       l.confidence_score, l.affected_user_count,
       CASE WHEN p.incident_id IS NULL THEN l.time_to_detect_sec ELSE 0.0 END AS time_to_detect_sec,
       CASE WHEN p.incident_id IS NULL THEN l.time_to_resolve_sec
            ELSE (epoch_us(p.check_at) - epoch_us(p.deployed_at)) / 1e6 END AS time_to_resolve_sec,
       l.commit_sha,
       CASE WHEN p.incident_id IS NULL THEN l.resolved ELSE true END AS resolved
FROM incident_log l LEFT JOIN p USING (incident_id)
