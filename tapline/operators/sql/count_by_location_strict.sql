-- Location counts leaving out blank addresses and rows without an id.
SELECT country, state, city, brewery_type, CAST(count(DISTINCT id) AS BIGINT) AS brewery_count,
  (SELECT max(ingestion_timestamp) FROM venue_dim) AS last_update
FROM venue_dim
WHERE has_proper_encoding AND id IS NOT NULL AND address IS NOT NULL AND trim(address, ' ') <> ''
GROUP BY country, state, city, brewery_type
