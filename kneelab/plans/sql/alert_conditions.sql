{runs}
, d AS (
  SELECT service_id, batch_size, avg(p95_ms) AS p95_latency_ms,
         100.0 * avg(CASE WHEN p95_ms > 20 THEN 1.0 ELSE 0.0 END) AS breach_rate_pct
  FROM runs GROUP BY 1, 2
)
SELECT service_id, batch_size,
       CASE WHEN breach_rate_pct >= 50 THEN 'CRITICAL' WHEN breach_rate_pct > 0 THEN 'WARNING' ELSE 'CAUTION' END AS level,
       breach_rate_pct, p95_latency_ms
FROM d WHERE breach_rate_pct > 0 OR p95_latency_ms > 15
