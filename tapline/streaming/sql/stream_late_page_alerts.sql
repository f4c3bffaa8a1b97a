-- Distinct fetch attempts that landed more than one hour after they were fetched.
SELECT DISTINCT ON (feed, ingestion_date, run_id, page, attempt)
  feed, ingestion_date, run_id, page, attempt, fetched_at, landed_at,
  (epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0 AS delay_seconds
FROM feed_pages
WHERE fetched_at IS NOT NULL AND epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000
