-- Every run in the landing zone with whether it has pages, a commit marker and the day's pointer.
WITH pointers AS (
  SELECT DISTINCT feed, ingestion_date, trim(content, E' \t\r\n') AS run_id
  FROM run_markers WHERE run_id IS NULL AND file_name = '_LATEST'
),
every AS (
  SELECT feed, ingestion_date, run_id, 1 AS src FROM feed_pages
  UNION ALL
  SELECT feed, ingestion_date, run_id, CASE WHEN file_name = '_SUCCESS' THEN 2 ELSE 0 END
  FROM run_markers WHERE run_id IS NOT NULL
  UNION ALL
  SELECT feed, ingestion_date, run_id, 4 FROM pointers
)
SELECT feed, ingestion_date, run_id,
  bool_or(src = 1) AS has_pages, bool_or(src = 2) AS committed, bool_or(src = 4) AS pointed
FROM every GROUP BY feed, ingestion_date, run_id
