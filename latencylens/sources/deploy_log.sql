-- The deploy log typed: deploy instant, sha with missing ones as unknown, repeats kept.
SELECT make_timestamp(CAST(trunc(epoch_seconds * 1000000) AS BIGINT)) AT TIME ZONE 'UTC' AS deployed_at,
       CASE WHEN commit_sha IS NULL OR commit_sha = '' THEN 'unknown' ELSE commit_sha END AS commit_sha,
       epoch_seconds
FROM deploy_log
