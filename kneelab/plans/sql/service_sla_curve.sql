{runs}
, j AS (
  SELECT r.*, coalesce(s.sla_limit_ms, 20.0) AS sla_limit_ms FROM runs r LEFT JOIN services s USING (service_id)
)
SELECT service_id, batch_size, max(sla_limit_ms) AS sla_limit_ms, count(*) AS runs, avg(avg_ms) AS avg_latency_ms,
       avg(p95_ms) AS p95_latency_ms,
       100.0 * avg(CASE WHEN p95_ms > sla_limit_ms THEN 1.0 ELSE 0.0 END) AS own_breach_pct,
       100.0 * avg(CASE WHEN p95_ms > 20 THEN 1.0 ELSE 0.0 END) AS breach_pct
FROM j GROUP BY service_id, batch_size
