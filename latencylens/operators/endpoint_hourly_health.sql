-- Hourly health per endpoint over the whole archive.
SELECT endpoint, timezone('UTC', date_trunc('hour', timezone('UTC', timestamp))) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status_code >= 500) AS server_errors,
       count(*) FILTER (WHERE status_code >= 500) / count(*) AS error_rate,
       avg(latency_ms) AS avg_latency_ms,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms,
       avg(db_query_count) AS avg_query_count, max(memory_mb) AS max_memory_mb
FROM request_events GROUP BY 1, 2
