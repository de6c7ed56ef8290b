WITH written AS (
  SELECT *, trim(split_part(regexp_extract(rtrim(error_message, E' \t\r\n'), '[^\n]*$'), ':', 1), E' \t\r\n') AS error_kind
  FROM request_events
  WHERE trim(error_message, E' \t\r\n') <> ''
), seen AS (
  SELECT *, min("timestamp") OVER (PARTITION BY endpoint, error_kind) AS first_time FROM written
)
SELECT endpoint, error_kind, count(*) AS errors, count(DISTINCT user_id) AS affected_users,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       min(CASE WHEN "timestamp" = first_time THEN commit_sha END) AS first_commit_sha
FROM seen
GROUP BY endpoint, error_kind
