-- Runs whose run id names another day than the day folder they sit in.
WITH runs AS (
  SELECT feed, ingestion_date, run_id FROM feed_pages
  UNION
  SELECT feed, ingestion_date, run_id FROM run_markers WHERE run_id IS NOT NULL
)
SELECT feed, ingestion_date, run_id,
  CAST(try_strptime(substr(run_id, 1, 8), '%Y%m%d') AS DATE) AS run_id_date
FROM runs
WHERE NOT starts_with(run_id, strftime(ingestion_date, '%Y%m%d'))
