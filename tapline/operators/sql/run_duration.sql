-- Per run: first fetch, last landing, commit marker time and the spans between, in seconds.
WITH runs AS (
  SELECT feed, ingestion_date, run_id, min(fetched_at) AS first_fetched_at, max(landed_at) AS last_landed_at
  FROM feed_pages GROUP BY feed, ingestion_date, run_id
),
commits AS (
  SELECT feed, ingestion_date, run_id, min(modified_at) AS committed_at
  FROM run_markers WHERE run_id IS NOT NULL AND file_name = '_SUCCESS'
  GROUP BY feed, ingestion_date, run_id
)
SELECT r.feed, r.ingestion_date, r.run_id, r.first_fetched_at, r.last_landed_at, c.committed_at,
  (epoch_us(r.last_landed_at) - epoch_us(r.first_fetched_at)) / 1000000.0 AS fetch_seconds,
  (epoch_us(c.committed_at) - epoch_us(r.first_fetched_at)) / 1000000.0 AS commit_seconds
FROM runs r LEFT JOIN commits c USING (feed, ingestion_date, run_id)
