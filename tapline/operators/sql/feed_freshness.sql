-- Per registered feed: newest selectable day up to the newest marker's date, and its age in days.
WITH per_day AS (
WITH committed AS (
  SELECT DISTINCT feed, ingestion_date, run_id FROM run_markers
  WHERE run_id IS NOT NULL AND file_name = '_SUCCESS'
),
pointers AS (
  SELECT DISTINCT feed, ingestion_date, trim(content, E' \t\r\n') AS pointer
  FROM run_markers WHERE run_id IS NULL AND file_name = '_LATEST'
),
greatest AS (
  SELECT feed, ingestion_date, max(run_id) AS greatest FROM committed GROUP BY feed, ingestion_date
),
valid AS (
  SELECT p.* FROM pointers p JOIN committed c
    ON c.feed = p.feed AND c.ingestion_date = p.ingestion_date AND c.run_id = p.pointer
)
SELECT g.feed, g.ingestion_date, coalesce(v.pointer, g.greatest) AS run_id, v.pointer IS NOT NULL AS by_pointer
FROM greatest g LEFT JOIN valid v USING (feed, ingestion_date)
),
clock AS (SELECT CAST(timezone('UTC', max(modified_at)) AS DATE) AS as_of FROM run_markers),
newest AS (
  SELECT feed, ingestion_date, run_id FROM (
    SELECT p.*, row_number() OVER (PARTITION BY feed ORDER BY ingestion_date DESC) AS rn
    FROM per_day p, clock WHERE p.ingestion_date <= clock.as_of
  ) WHERE rn = 1
)
SELECT r.feed, n.ingestion_date AS last_date, n.run_id,
  CAST(date_diff('day', n.ingestion_date, (SELECT as_of FROM clock)) AS INTEGER) AS days_stale
FROM feed_registry r LEFT JOIN newest n USING (feed)
