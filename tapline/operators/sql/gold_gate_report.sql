-- The aggregate's three gates over one computation of the aggregate.
WITH agg AS (
  SELECT country, state, city, brewery_type, count(DISTINCT id) AS brewery_count
  FROM venue_dim WHERE has_proper_encoding AND has_address
  GROUP BY country, state, city, brewery_type
),
stats AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE brewery_count <= 0) AS non_positive,
    count(*) FILTER (WHERE country IS NULL OR state IS NULL OR brewery_type IS NULL) AS null_keys
  FROM agg
)
SELECT 'non_empty' AS check_name, 'error' AS severity, CAST(total AS BIGINT) AS total,
  CAST(NULL AS BIGINT) AS invalid, total > 0 AS passed FROM stats
UNION ALL
SELECT 'positive_count', 'error', CAST(total AS BIGINT), CAST(non_positive AS BIGINT), non_positive = 0 FROM stats
UNION ALL
SELECT 'null_keys', 'warn', CAST(total AS BIGINT), CAST(null_keys AS BIGINT), null_keys = 0 FROM stats
