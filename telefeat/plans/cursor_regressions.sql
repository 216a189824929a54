-- Successful runs whose cursor is unreadable or went backwards.
WITH p AS (
  SELECT *,
    CASE WHEN regexp_matches(cursor_out, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$')
      THEN TRY_CAST(replace(cursor_out, 'T', ' ') AS TIMESTAMP) END AS o,
    CASE WHEN regexp_matches(cursor_in, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$')
      THEN TRY_CAST(replace(cursor_in, 'T', ' ') AS TIMESTAMP) END AS i
  FROM export_ledger WHERE path IS NOT NULL
)
SELECT job, run_ts, cursor_in, cursor_out,
  CASE WHEN o IS NULL THEN 'unparsed' ELSE 'backwards' END AS problem
FROM p WHERE o IS NULL OR (i IS NOT NULL AND o < i)
