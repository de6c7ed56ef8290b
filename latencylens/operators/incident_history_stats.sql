-- Per endpoint: incident counts and mean times to detect and resolve.
SELECT endpoint, count(*) AS incidents, count(*) FILTER (WHERE resolved) AS resolved,
       count(*) - count(*) FILTER (WHERE resolved) AS open,
       avg(time_to_resolve_sec) FILTER (WHERE resolved) AS mean_time_to_resolve_sec,
       avg(time_to_detect_sec) FILTER (WHERE resolved) AS mean_time_to_detect_sec,
       max(time_to_resolve_sec) FILTER (WHERE resolved) AS max_time_to_resolve_sec,
       max(started_at) AS last_started_at
FROM incident_log GROUP BY endpoint
