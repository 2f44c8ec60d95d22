{runs}
{stress}
SELECT service_id, batch_size, from_resource, to_resource FROM (
  SELECT service_id, batch_size, lag(dominant) OVER (PARTITION BY service_id ORDER BY batch_size) AS from_resource,
         dominant AS to_resource
  FROM dom)
WHERE from_resource IS NOT NULL AND from_resource <> to_resource
