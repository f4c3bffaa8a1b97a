-- Distinct trusted venues per country, state, city and type, stamped with the newest dimension time.
SELECT country, state, city, brewery_type, CAST(count(DISTINCT id) AS BIGINT) AS brewery_count,
  (SELECT max(ingestion_timestamp) FROM venue_dim) AS last_update
FROM venue_dim WHERE has_proper_encoding AND has_address
GROUP BY country, state, city, brewery_type
