-- Per-minute trends over every event: what the trend stream holds once all input is processed.
SELECT endpoint, date_trunc('minute', timestamp) AS minute, count(*) AS requests,
       CAST((2 * sum(CAST(round(latency_ms * 100) AS HUGEINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_latency_ms,
       floor(quantile_cont(latency_ms, 0.95) * 100 + 0.5 + 1e-6) / 100 AS p95_latency_ms,
       CAST((20 * sum(db_query_count) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS avg_query_count,
       max(db_query_count) AS max_query_count
FROM request_events GROUP BY 1, 2
