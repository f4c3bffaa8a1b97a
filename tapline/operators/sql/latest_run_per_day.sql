-- The run to read per feed and day: the pointed run if committed, else the greatest committed run id.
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
