-- Database call count (null timings count) and total known time per request.
SELECT request_id, CAST(COALESCE(len(db_call_ms), 0) AS INTEGER) AS db_query_count,
       COALESCE(list_sum(list_filter(db_call_ms, lambda x: x IS NOT NULL)), 0.0) AS db_query_time_ms
FROM request_log
