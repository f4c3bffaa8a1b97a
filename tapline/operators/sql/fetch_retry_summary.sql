-- Per run: attempts, errors, throttling, retried pages and first failed page.
WITH attempts AS (
  SELECT DISTINCT feed, ingestion_date, run_id, page, attempt, status FROM (
    SELECT DISTINCT ON (feed, ingestion_date, run_id, page, attempt) * FROM feed_pages)
),
per_page AS (
  SELECT feed, ingestion_date, run_id, page, count(*) AS n_attempts,
    count(*) FILTER (WHERE status <> 200) AS n_errors,
    count(*) FILTER (WHERE status = 429) AS n_throttled,
    count(*) FILTER (WHERE status = 200) AS n_ok
  FROM attempts GROUP BY feed, ingestion_date, run_id, page
)
SELECT feed, ingestion_date, run_id,
  CAST(count(*) AS BIGINT) AS n_pages,
  CAST(sum(n_attempts) AS BIGINT) AS n_attempts,
  CAST(sum(n_errors) AS BIGINT) AS n_errors,
  CAST(sum(n_throttled) AS BIGINT) AS n_throttled,
  CAST(count(*) FILTER (WHERE n_attempts >= 2) AS BIGINT) AS n_retried_pages,
  CAST(min(page) FILTER (WHERE n_ok = 0) AS INTEGER) AS first_failed_page
FROM per_page GROUP BY feed, ingestion_date, run_id
