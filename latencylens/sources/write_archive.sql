-- The archive read back: millisecond timestamps, NULL error as empty text, hour partition keys as text.
SELECT date_trunc('millisecond', timestamp) AS timestamp, endpoint, method, status_code, latency_ms, db_query_count,
       db_query_time_ms, user_id, session_id, memory_mb, commit_sha, COALESCE(error_message, '') AS error_message,
       strftime(timezone('UTC', timestamp), '%Y') AS year, strftime(timezone('UTC', timestamp), '%m') AS month,
       strftime(timezone('UTC', timestamp), '%d') AS day, strftime(timezone('UTC', timestamp), '%H') AS hour
FROM request_events
