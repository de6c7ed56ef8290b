-- Digest of each endpoint's five latest resolved incidents, newest first.
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY started_at DESC, incident_id DESC) AS rank
  FROM incident_log WHERE resolved),
l AS (
  SELECT endpoint, rank,
         '- Incident ' || incident_id || ': ' || COALESCE(root_cause, 'None') || ' | Fix: ' ||
         CASE WHEN fix_applied IS NULL OR fix_applied = '' THEN 'unknown' ELSE substring(fix_applied, 1, 100) END ||
         ' | Resolved in ' || COALESCE(CAST(CAST(round_even(time_to_resolve_sec, 0) AS BIGINT) AS VARCHAR), 'unknown') || 's' AS line
  FROM s WHERE rank <= 5),
g AS (SELECT endpoint, string_agg(line, chr(10) ORDER BY rank) AS digest FROM l GROUP BY endpoint)
SELECT e.endpoint, COALESCE(g.digest, 'None on record.') AS digest
FROM (SELECT DISTINCT endpoint FROM incident_log) e LEFT JOIN g USING (endpoint)
