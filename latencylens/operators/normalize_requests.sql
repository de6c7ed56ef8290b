-- Request log rows as request events with defaults for missing session, commit and user.
SELECT request_id, ended_at AS timestamp, path AS endpoint, method, status_code,
       CAST(round(CAST(epoch_us(ended_at) - epoch_us(started_at) AS DECIMAL(20,0)) / 1000, 2) AS DOUBLE) AS latency_ms,
       COALESCE(user_id, 'anonymous-request-' || CAST(request_id AS VARCHAR)) AS user_id,
       COALESCE(session_id, 'default') AS session_id, COALESCE(commit_sha, 'unknown') AS commit_sha,
       0.0 AS memory_mb, CAST(NULL AS VARCHAR) AS error_message
FROM request_log
