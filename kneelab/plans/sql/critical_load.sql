{runs}
{verdicts}
, obs AS (
  SELECT service_id, min(batch_size) FILTER (WHERE bottleneck_type = 'throughput_collapse') AS observed
  FROM vv GROUP BY service_id
), q AS (
  SELECT service_id, batch_size, 1.0 - tp / max(tp) OVER (PARTITION BY service_id) AS rho FROM vc
), l AS (
  SELECT *, lag(rho) OVER w AS rp, CAST(lag(batch_size) OVER w AS DOUBLE) AS xp
  FROM q WINDOW w AS (PARTITION BY service_id ORDER BY batch_size)
), c AS (
  SELECT service_id,
         arg_min(xp + coalesce((0.85 - rp) / nullif(rho - rp, 0), 1.0) * (batch_size - xp), batch_size)
           FILTER (WHERE rp < 0.85 AND rho >= 0.85) AS critical_batch
  FROM l GROUP BY service_id
)
SELECT c.service_id, critical_batch, observed,
       CASE WHEN critical_batch IS NOT NULL AND observed IS NOT NULL
            THEN abs(critical_batch - observed) / observed < 0.25 END AS close_match
FROM c LEFT JOIN obs USING (service_id)
