-- Before (other commits, last 30 min) versus after (last 3 min) per incident, with affected users.
WITH i AS (SELECT incident_id, endpoint, started_at AS t FROM incident_log),
w AS (
  SELECT i.incident_id, i.t, e.timestamp, e.commit_sha, e.status_code, e.latency_ms, e.db_query_count,
         e.db_query_time_ms, e.memory_mb, e.user_id
  FROM i JOIN request_events e
    ON e.endpoint = i.endpoint AND e.timestamp > i.t - INTERVAL 30 MINUTE AND e.timestamp <= i.t),
f AS (SELECT incident_id, commit_sha, min(timestamp) AS first_seen FROM w GROUP BY 1, 2),
s AS (SELECT incident_id, commit_sha AS suspect FROM (
        SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY first_seen DESC, commit_sha DESC) AS rn FROM f)
      WHERE rn = 1),
b AS (
  SELECT w.incident_id,
         COALESCE(avg(latency_ms) FILTER (WHERE w.commit_sha <> s.suspect), 0.0) AS latency_before_ms,
         COALESCE(avg(db_query_count) FILTER (WHERE w.commit_sha <> s.suspect), 0.0) AS query_count_before,
         COALESCE(avg(db_query_time_ms) FILTER (WHERE w.commit_sha <> s.suspect), 0.0) AS db_time_before_ms,
         COALESCE(avg(memory_mb) FILTER (WHERE w.commit_sha <> s.suspect), 0.0) AS memory_before_mb
  FROM w JOIN s USING (incident_id) GROUP BY 1),
a AS (
  SELECT incident_id,
         COALESCE(avg(latency_ms) FILTER (WHERE status_code < 500), 0.0) AS latency_after_ms,
         COALESCE(avg(db_query_time_ms), 0.0) AS db_time_after_ms,
         COALESCE(avg(memory_mb), 0.0) AS memory_after_mb
  FROM w WHERE timestamp > t - INTERVAL 3 MINUTE GROUP BY 1),
m AS (
  SELECT incident_id, q AS query_count_after FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY minute DESC) AS rn FROM (
      SELECT incident_id, date_trunc('minute', timestamp) AS minute, round(avg(db_query_count), 1) AS q
      FROM w WHERE timestamp > t - INTERVAL 3 MINUTE GROUP BY 1, 2))
  WHERE rn = 1),
base AS (
  SELECT i.incident_id, i.t, COALESCE(s.suspect, 'unknown') AS commit_sha,
         COALESCE(b.latency_before_ms, 0.0) AS latency_before_ms, COALESCE(a.latency_after_ms, 0.0) AS latency_after_ms,
         COALESCE(b.query_count_before, 0.0) AS query_count_before, COALESCE(m.query_count_after, 0.0) AS query_count_after,
         COALESCE(b.db_time_before_ms, 0.0) AS db_time_before_ms, COALESCE(a.db_time_after_ms, 0.0) AS db_time_after_ms,
         COALESCE(b.memory_before_mb, 0.0) AS memory_before_mb, COALESCE(a.memory_after_mb, 0.0) AS memory_after_mb
  FROM i LEFT JOIN s USING (incident_id) LEFT JOIN b USING (incident_id)
         LEFT JOIN a USING (incident_id) LEFT JOIN m USING (incident_id)),
u AS (
  SELECT w.incident_id, list_sort(list(DISTINCT w.user_id)) AS users
  FROM w JOIN base USING (incident_id)
  WHERE w.timestamp > base.t - INTERVAL 15 MINUTE
    AND w.latency_ms > CASE WHEN base.latency_before_ms = 0 THEN 100.0 ELSE 2 * base.latency_before_ms END
  GROUP BY 1)
SELECT base.incident_id, commit_sha, t - INTERVAL 15 MINUTE AS regression_start_time,
       latency_before_ms, latency_after_ms,
       CASE WHEN latency_before_ms = 0 THEN 1.0 ELSE floor(latency_after_ms / latency_before_ms * 10 + 0.5 + 1e-9) / 10 END AS latency_multiplier,
       query_count_before, query_count_after,
       CASE WHEN query_count_before = 0 THEN 1.0 ELSE floor(query_count_after / query_count_before * 10 + 0.5 + 1e-9) / 10 END AS query_multiplier,
       db_time_before_ms, db_time_after_ms, memory_before_mb, memory_after_mb,
       COALESCE(u.users, CAST([] AS VARCHAR[])) AS affected_user_ids
FROM base LEFT JOIN u USING (incident_id)
