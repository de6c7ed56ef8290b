WITH stored AS (
  SELECT * REPLACE (date_trunc('millisecond', "timestamp") AS "timestamp", coalesce(error_message, '') AS error_message)
  FROM request_events
), before AS (
  SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS rows_before FROM stored GROUP BY 1
), after AS (
  SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS rows_after FROM (SELECT DISTINCT * FROM stored) GROUP BY 1
)
SELECT hour, rows_before, rows_after, rows_before - rows_after AS copies_dropped FROM before JOIN after USING (hour)
