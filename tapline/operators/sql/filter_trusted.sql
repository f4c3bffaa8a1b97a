-- Dimension rows with proper encoding and an address.
SELECT * FROM venue_dim WHERE has_proper_encoding AND has_address
