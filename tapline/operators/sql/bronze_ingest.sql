-- Manifest rows of the runs an ingest commits (commit time: the newest landed page).
WITH progress AS (
WITH attempts AS (
  SELECT DISTINCT ON (feed, ingestion_date, run_id, page, attempt) *
  FROM feed_pages
),
decoded AS (
  SELECT *, try(decode(body)) AS txt FROM attempts
),
profile AS (
  SELECT feed, ingestion_date, run_id, page, attempt, status,
    CASE
      WHEN status <> 200 THEN 'error'
      WHEN txt IS NULL THEN 'invalid'
      WHEN NOT json_valid(txt) THEN 'invalid'
      WHEN json_type(txt) <> 'ARRAY' THEN 'invalid'
      WHEN json_array_length(txt) = 0 THEN 'end'
      ELSE 'data'
    END AS kind,
    CASE WHEN status = 200 AND txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'ARRAY'
         THEN json_array_length(txt) END AS n_records
  FROM decoded
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed, ingestion_date, run_id, page ORDER BY attempt DESC) AS rn
  FROM profile WHERE status = 200
),
responses AS (
  SELECT feed, ingestion_date, run_id, page, kind, n_records FROM ranked WHERE rn = 1
),
data_pages AS (
  SELECT feed, ingestion_date, run_id, page, n_records FROM responses WHERE kind = 'data'
),
runs AS (
  SELECT feed, ingestion_date, run_id,
    count(*) AS attempts, count(*) FILTER (WHERE status <> 200) AS failed_attempts
  FROM profile GROUP BY feed, ingestion_date, run_id
),
candidates AS (
  SELECT feed, ingestion_date, run_id, 1 AS page FROM runs
  UNION ALL
  SELECT feed, ingestion_date, run_id, page + 1 FROM data_pages
),
stops AS (
  SELECT c.feed, c.ingestion_date, c.run_id, min(c.page) AS k
  FROM candidates c
  WHERE c.page >= 1 AND NOT EXISTS (
    SELECT 1 FROM data_pages d
    WHERE d.feed = c.feed AND d.ingestion_date = c.ingestion_date AND d.run_id = c.run_id AND d.page = c.page)
  GROUP BY c.feed, c.ingestion_date, c.run_id
)
SELECT r.feed, r.ingestion_date, r.run_id, s.k,
  coalesce(rk.kind, 'missing') AS stop_kind,
  CAST(coalesce((SELECT sum(d.n_records) FROM data_pages d
     WHERE d.feed = r.feed AND d.ingestion_date = r.ingestion_date AND d.run_id = r.run_id AND d.page < s.k), 0) AS BIGINT)
    AS total_records,
  r.attempts, r.failed_attempts
FROM runs r
JOIN stops s USING (feed, ingestion_date, run_id)
LEFT JOIN responses rk ON rk.feed = r.feed AND rk.ingestion_date = r.ingestion_date AND rk.run_id = r.run_id AND rk.page = s.k
),
committing AS (
  SELECT p.*, f.per_page, f.api_url, f.allow_multiple_runs,
    row_number() OVER (PARTITION BY p.feed, p.ingestion_date ORDER BY p.run_id) AS n
  FROM progress p JOIN feed_registry f ON f.feed = p.feed
  WHERE p.stop_kind = 'end' AND p.total_records > 0 AND p.total_records >= f.expected_min
)
SELECT feed, ingestion_date, run_id, CAST(k - 1 AS BIGINT) AS total_pages, total_records,
  CAST(per_page AS INTEGER) AS per_page, api_url,
  (SELECT max(landed_at) FROM feed_pages) AS finished_at_utc
FROM committing WHERE allow_multiple_runs OR n = 1
