-- Fetch, skip or reject each fetch request.
WITH done AS (
  SELECT DISTINCT feed, ingestion_date FROM run_markers WHERE run_id IS NULL AND file_name = '_SUCCESS'
)
SELECT q.request_id, q.feed, q.ingestion_date,
  CASE
    WHEN q.ingestion_date IS NULL OR f.feed IS NULL THEN 'reject'
    WHEN d.feed IS NOT NULL AND NOT coalesce(q.allow_rerun, f.allow_multiple_runs, false) THEN 'skip'
    ELSE 'fetch'
  END AS decision
FROM fetch_requests q
LEFT JOIN feed_registry f ON f.feed = q.feed
LEFT JOIN done d ON d.feed = q.feed AND d.ingestion_date = q.ingestion_date
