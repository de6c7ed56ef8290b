-- The commit that first appeared most recently inside (t - 30 min, t].
WITH f AS (
  SELECT endpoint, commit_sha, min(timestamp) AS first_seen
  FROM request_events WHERE timestamp > TIMESTAMPTZ '2026-03-09 14:00:00+00' - INTERVAL 30 MINUTE AND timestamp <= TIMESTAMPTZ '2026-03-09 14:00:00+00' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY first_seen DESC, commit_sha DESC) AS rn FROM f)
SELECT endpoint, commit_sha, first_seen FROM r WHERE rn = 1
