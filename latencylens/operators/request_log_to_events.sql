-- Request events with database call counts and time rounded to 2 dp.
SELECT request_id, ended_at AS timestamp, path AS endpoint, method, status_code,
       CAST(round(CAST(epoch_us(ended_at) - epoch_us(started_at) AS DECIMAL(20,0)) / 1000, 2) AS DOUBLE) AS latency_ms,
       CAST(COALESCE(len(db_call_ms), 0) AS INTEGER) AS db_query_count,
       CAST(round(COALESCE(list_sum(list_transform(list_filter(db_call_ms, lambda x: x IS NOT NULL), lambda x: CAST(x AS DECIMAL(28,6)))), 0), 2) AS DOUBLE) AS db_query_time_ms,
       COALESCE(user_id, 'anonymous-request-' || CAST(request_id AS VARCHAR)) AS user_id,
       COALESCE(session_id, 'default') AS session_id, 0.0 AS memory_mb,
       COALESCE(commit_sha, 'unknown') AS commit_sha, CAST(NULL AS VARCHAR) AS error_message
FROM request_log
