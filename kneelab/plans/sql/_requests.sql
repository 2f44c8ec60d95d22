-- Shared prefix: distinct requests with a batch size, matched to the nearest curve point of their service.
, req AS (
  SELECT DISTINCT ON (request_id) request_id, service_id, batch_size FROM score_requests WHERE batch_size IS NOT NULL
), pts AS (SELECT DISTINCT service_id, batch_size AS point FROM runs),
near AS (
  SELECT request_id, service_id, batch_size, point AS matched_batch FROM (
    SELECT req.*, pts.point,
           row_number() OVER (PARTITION BY request_id ORDER BY abs(req.batch_size - pts.point), pts.point) AS k
    FROM req JOIN pts USING (service_id))
  WHERE k = 1
)
