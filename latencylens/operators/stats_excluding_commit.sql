-- Means over (t - 30 min, t] of every commit other than the suspect.
WITH w AS (SELECT * FROM request_events WHERE timestamp > TIMESTAMPTZ '2026-03-09 14:00:00+00' - INTERVAL 30 MINUTE AND timestamp <= TIMESTAMPTZ '2026-03-09 14:00:00+00'),
f AS (SELECT endpoint, commit_sha, min(timestamp) AS first_seen FROM w GROUP BY 1, 2),
s AS (SELECT endpoint, commit_sha AS suspect_commit FROM (
        SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY first_seen DESC, commit_sha DESC) AS rn FROM f)
      WHERE rn = 1)
SELECT s.endpoint, s.suspect_commit,
       COALESCE(avg(w.latency_ms) FILTER (WHERE w.commit_sha <> s.suspect_commit), 0.0) AS avg_latency_ms,
       COALESCE(avg(w.db_query_count) FILTER (WHERE w.commit_sha <> s.suspect_commit), 0.0) AS avg_query_count,
       COALESCE(avg(w.db_query_time_ms) FILTER (WHERE w.commit_sha <> s.suspect_commit), 0.0) AS avg_db_time_ms,
       COALESCE(avg(w.memory_mb) FILTER (WHERE w.commit_sha <> s.suspect_commit), 0.0) AS avg_memory_mb
FROM s JOIN w ON w.endpoint = s.endpoint
GROUP BY s.endpoint, s.suspect_commit
