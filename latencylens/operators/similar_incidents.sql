-- The five most recently started resolved incidents per endpoint.
SELECT endpoint, rank, incident_id, started_at, root_cause, fix_applied, time_to_resolve_sec FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY endpoint ORDER BY started_at DESC, incident_id DESC) AS INTEGER) AS rank
  FROM incident_log WHERE resolved)
WHERE rank <= 5
