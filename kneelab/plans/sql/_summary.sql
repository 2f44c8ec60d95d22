-- Shared prefix: the per-batch summary joining curve (mean breach rule), verdict, cost, utilization and intensity.
, pk AS (
  SELECT service_id, max(m) AS peak FROM (SELECT service_id, batch_size, avg(tp) AS m FROM runs GROUP BY 1, 2)
  GROUP BY 1
), ru AS (
  SELECT r.*, CASE WHEN pk.peak = 0 OR r.tp IS NULL THEN NULL ELSE greatest(0.0, 1 - r.tp / pk.peak) END AS rho
  FROM runs r LEFT JOIN pk USING (service_id)
), bc AS (
  SELECT service_id, batch_size, avg(avg_ms) AS avg_latency_ms, avg(p95_ms) AS p95_latency_ms, avg(tp) AS throughput,
         100.0 * avg(CASE WHEN avg_ms > 20 THEN 1.0 ELSE 0.0 END) AS sla_breach_pct, avg(rho) AS mean_rho
  FROM ru GROUP BY service_id, batch_size
), summary AS (
  SELECT bc.*, vv.bottleneck_type, vv.severity, coalesce(cost.total, 0.0) AS total_cost_usd,
         (2.0 * bc.batch_size * 512 * 512) / ((2 * bc.batch_size * 512 + 512 * 512) * 4) AS ai,
         100.0 * (bc.throughput / max(bc.throughput) OVER (PARTITION BY bc.service_id)) AS efficiency
  FROM bc LEFT JOIN vv USING (service_id, batch_size) LEFT JOIN cost USING (service_id, batch_size)
)
