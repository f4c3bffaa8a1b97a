-- Ingestion date and run id of each fetch request, from one UTC clock reading.
SELECT request_id,
  CAST(timezone('UTC', requested_at) AS DATE) AS run_date,
  strftime(timezone('UTC', requested_at), '%Y%m%d_%H%M%S') AS run_id
FROM fetch_requests
