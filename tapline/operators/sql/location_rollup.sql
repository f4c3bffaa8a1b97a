-- Distinct trusted venues at every level of the place hierarchy.
SELECT CAST(4 - (grouping(country) + grouping(state) + grouping(city) + grouping(brewery_type)) AS INTEGER) AS level,
  country, state, city, brewery_type, CAST(count(DISTINCT id) AS BIGINT) AS brewery_count
FROM venue_dim WHERE has_proper_encoding AND has_address
GROUP BY ROLLUP (country, state, city, brewery_type)
