-- Hourly fetch error rate per feed by fetch time, over distinct attempts.
WITH attempts AS (
  SELECT DISTINCT ON (feed, ingestion_date, run_id, page, attempt) * FROM feed_pages
)
SELECT feed, time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start,
  CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(*) FILTER (WHERE status <> 200) AS BIGINT) AS errors,
  count(*) FILTER (WHERE status <> 200) / count(*) AS error_ratio
FROM attempts WHERE fetched_at IS NOT NULL
GROUP BY feed, time_bucket(INTERVAL 1 HOUR, fetched_at)
