-- First archived request of each deployed commit at or after its deploy.
WITH d AS (
  SELECT DISTINCT make_timestamp(CAST(trunc(epoch_seconds * 1000000) AS BIGINT)) AT TIME ZONE 'UTC' AS deployed_at, commit_sha
  FROM deploy_log WHERE commit_sha IS NOT NULL AND commit_sha <> '' AND commit_sha <> 'unknown'),
f AS (
  SELECT d.deployed_at, d.commit_sha, min(e.timestamp) AS first_event_at
  FROM d JOIN request_events e ON e.commit_sha = d.commit_sha AND e.timestamp >= d.deployed_at
  GROUP BY 1, 2)
SELECT d.deployed_at, d.commit_sha, f.first_event_at,
       (epoch_us(f.first_event_at) - epoch_us(d.deployed_at)) / 1e6 AS lag_sec
FROM d LEFT JOIN f USING (deployed_at, commit_sha)
