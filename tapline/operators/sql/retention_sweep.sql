-- Runs older than their feed's retention period (as of the newest landed page's date), with rows to drop.
WITH catalog AS (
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
),
clock AS (SELECT CAST(timezone('UTC', max(landed_at)) AS DATE) AS as_of FROM feed_pages),
aged AS (
  SELECT c.feed, c.ingestion_date, c.run_id, CAST(coalesce(f.retention_days, 30) AS INTEGER) AS retention_days
  FROM catalog c LEFT JOIN feed_registry f ON f.feed = c.feed
)
SELECT a.feed, a.ingestion_date, a.run_id, a.retention_days,
  CAST((SELECT count(*) FROM feed_pages p WHERE p.feed = a.feed AND p.ingestion_date = a.ingestion_date AND p.run_id = a.run_id) AS BIGINT) AS n_page_rows,
  CAST((SELECT count(*) FROM run_markers m WHERE m.feed = a.feed AND m.ingestion_date = a.ingestion_date AND m.run_id = a.run_id) AS BIGINT) AS n_marker_rows
FROM aged a, clock
WHERE a.ingestion_date < clock.as_of - a.retention_days
