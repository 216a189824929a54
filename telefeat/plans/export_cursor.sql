-- Stored cursor per job: greatest readable cursor_out, else the epoch.
WITH p AS (
  SELECT *, CASE WHEN regexp_matches(cursor_out, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$')
    THEN TRY_CAST(replace(cursor_out, 'T', ' ') AS TIMESTAMP) END AS parsed
  FROM export_ledger
), j AS (
  SELECT job, coalesce(max(parsed), TIMESTAMP '1970-01-01 00:00:00') AS cursor, count(*) AS runs,
    count(*) FILTER (WHERE path IS NULL) AS failed_runs,
    count(*) FILTER (WHERE cursor_out IS NOT NULL AND parsed IS NULL) AS unparsed
  FROM p GROUP BY job
)
SELECT job, cursor,
  CASE WHEN microsecond(cursor) % 1000000 = 0 THEN strftime(cursor, '%Y-%m-%dT%H:%M:%S')
       ELSE strftime(cursor, '%Y-%m-%dT%H:%M:%S.%f') END AS cursor_text,
  runs, failed_runs, unparsed
FROM j
