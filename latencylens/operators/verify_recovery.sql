-- Recovery checks every 10 s up to 300 s after each incident's first successful deploy.
WITH d AS (
  SELECT incident_id, arg_min(endpoint, (deployed_at, baseline_latency_ms)) AS endpoint,
         min(deployed_at) AS deployed_at, arg_min(baseline_latency_ms, (deployed_at, baseline_latency_ms)) AS baseline
  FROM fix_deploys WHERE succeeded GROUP BY incident_id),
c AS (SELECT d.*, j, d.deployed_at + j * INTERVAL 10 SECOND AS check_at FROM d, range(1, 31) r(j)),
r AS (
  SELECT c.incident_id, c.j, c.check_at, c.baseline, c.deployed_at, c.endpoint,
         COALESCE(avg(e.latency_ms), 0.0) AS reading
  FROM c LEFT JOIN request_events e ON e.endpoint = c.endpoint AND e.status_code < 500
       AND e.timestamp > c.check_at - INTERVAL 2 MINUTE AND e.timestamp <= c.check_at
  GROUP BY ALL),
p AS (SELECT incident_id, arg_min(check_at, j) AS check_at, arg_min(reading, j) AS reading
      FROM r WHERE reading > 0 AND reading <= baseline * 1.3 GROUP BY incident_id)
SELECT d.incident_id, d.endpoint, p.incident_id IS NOT NULL AS recovered,
       COALESCE(p.check_at, d.deployed_at + INTERVAL 300 SECOND) AS check_at,
       (epoch_us(COALESCE(p.check_at, d.deployed_at + INTERVAL 300 SECOND)) - epoch_us(d.deployed_at)) / 1e6 AS elapsed_sec,
       p.reading AS reading_ms
FROM d LEFT JOIN p USING (incident_id)
