-- Fetch-log rows landed more than once, with their number of copies.
SELECT feed, ingestion_date, run_id, page, attempt, CAST(count(*) AS BIGINT) AS copies
FROM feed_pages
GROUP BY feed, ingestion_date, run_id, page, attempt, status, per_page, fetched_at, landed_at, body
HAVING count(*) >= 2
