-- Commits per endpoint by first appearance inside (t - 30 min, t], newest first.
WITH f AS (
  SELECT endpoint, commit_sha, min(timestamp) AS first_seen
  FROM request_events WHERE timestamp > TIMESTAMPTZ '2026-03-09 14:00:00+00' - INTERVAL 30 MINUTE AND timestamp <= TIMESTAMPTZ '2026-03-09 14:00:00+00' GROUP BY 1, 2)
SELECT endpoint, commit_sha, first_seen,
       CAST(row_number() OVER (PARTITION BY endpoint ORDER BY first_seen DESC, commit_sha DESC) AS INTEGER) AS rank
FROM f
