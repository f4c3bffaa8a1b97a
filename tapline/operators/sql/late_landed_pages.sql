-- Page rows of committed runs that landed after the run's commit marker.
WITH commits AS (
  SELECT feed, ingestion_date, run_id, min(modified_at) AS committed_at
  FROM run_markers WHERE run_id IS NOT NULL AND file_name = '_SUCCESS'
  GROUP BY feed, ingestion_date, run_id
),
rows AS (
  SELECT DISTINCT ON (feed, ingestion_date, run_id, page, attempt) feed, ingestion_date, run_id, page, attempt, landed_at
  FROM feed_pages
)
SELECT r.feed, r.ingestion_date, r.run_id, r.page, r.attempt, r.landed_at, c.committed_at,
  (epoch_us(r.landed_at) - epoch_us(c.committed_at)) / 1000000.0 AS lateness_seconds
FROM rows r JOIN commits c USING (feed, ingestion_date, run_id)
WHERE r.landed_at > c.committed_at
