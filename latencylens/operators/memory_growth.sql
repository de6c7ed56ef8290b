WITH deploys AS (
  SELECT epoch_seconds, max(commit_sha) AS deployed FROM deploy_log GROUP BY epoch_seconds
), timed AS (
  SELECT endpoint, memory_mb, commit_sha, epoch_us("timestamp") / 1e6 AS served_at FROM request_events
), served AS (
  SELECT t.*, d.epoch_seconds, d.deployed FROM timed t ASOF JOIN deploys d ON t.served_at >= d.epoch_seconds
)
SELECT epoch_seconds, endpoint, any_value(deployed) AS commit_sha, count(*) AS requests,
       regr_slope(memory_mb, (served_at - epoch_seconds) / 3600) AS growth_mb_per_hour, max(memory_mb) AS peak_memory_mb
FROM served
WHERE commit_sha = deployed AND deployed NOT IN ('', 'unknown')
GROUP BY epoch_seconds, endpoint
HAVING min(served_at) < max(served_at)
