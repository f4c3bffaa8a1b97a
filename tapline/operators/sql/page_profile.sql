-- Every distinct fetch attempt classified as error, data, end or invalid.
WITH attempts AS (
  SELECT DISTINCT ON (feed, ingestion_date, run_id, page, attempt) *
  FROM feed_pages
),
decoded AS (
  SELECT *, try(decode(body)) AS txt FROM attempts
),
classified AS (
  SELECT *,
    CASE
      WHEN status <> 200 THEN 'error'
      WHEN txt IS NULL THEN 'invalid'
      WHEN NOT json_valid(txt) THEN 'invalid'
      WHEN json_type(txt) <> 'ARRAY' THEN 'invalid'
      WHEN json_array_length(txt) = 0 THEN 'end'
      ELSE 'data'
    END AS kind
  FROM decoded
)
SELECT feed, ingestion_date, run_id, page, attempt, status, kind,
  CASE WHEN kind IN ('end', 'data') THEN CAST(json_array_length(txt) AS INTEGER) END AS n_records,
  CAST(octet_length(body) AS INTEGER) AS body_bytes
FROM classified
