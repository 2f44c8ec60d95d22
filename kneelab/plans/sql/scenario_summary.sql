{runs}
, c AS (
  SELECT service_id, scenario, batch_size, avg(avg_ms) AS lat, avg(p99_ms) AS p99, avg(tp) AS tp,
         100.0 * avg(CASE WHEN p95_ms > 20 THEN 1.0 ELSE 0.0 END) AS breach_pct
  FROM runs WHERE scenario IS NOT NULL GROUP BY 1, 2, 3
)
SELECT service_id, scenario, count(*) AS points, avg(lat) AS mean_latency_ms, avg(breach_pct) AS mean_breach_pct,
       max(p99) AS max_p99_ms, min(tp) AS min_throughput
FROM c GROUP BY 1, 2
