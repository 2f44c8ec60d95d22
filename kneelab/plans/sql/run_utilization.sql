{runs}
, p AS (
  SELECT service_id, max(m) AS peak FROM (SELECT service_id, batch_size, avg(tp) AS m FROM runs GROUP BY 1, 2)
  GROUP BY 1
), u AS (
  SELECT r.run_id, r.service_id, r.batch_size, r.tp AS throughput, p.peak,
         CASE WHEN p.peak = 0 OR r.tp IS NULL THEN NULL ELSE greatest(0.0, 1 - r.tp / p.peak) END AS rho
  FROM runs r LEFT JOIN p USING (service_id)
)
SELECT *, CASE WHEN rho IS NULL THEN NULL ELSE least(rho, 0.97) END AS rho_capped FROM u
