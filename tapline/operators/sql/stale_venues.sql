-- Per country and state: venues not refreshed in the 30 days before the newest dimension time.
SELECT country, state, CAST(count(*) AS BIGINT) AS n_venues,
  CAST(count(*) FILTER (WHERE ingestion_timestamp < (SELECT max(ingestion_timestamp) FROM venue_dim) - INTERVAL 30 DAY) AS BIGINT) AS n_stale,
  min(ingestion_timestamp) AS oldest_refresh
FROM venue_dim GROUP BY country, state
