{runs}
, f AS (
  SELECT *, last_value(cpu IGNORE NULLS) OVER (PARTITION BY service_id ORDER BY wall_clock_time, run_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpu_clean
  FROM runs
), pk AS (
  SELECT service_id, max(m) AS peak FROM (SELECT service_id, batch_size, avg(tp) AS m FROM runs GROUP BY 1, 2)
  GROUP BY 1
)
SELECT row_number() OVER (ORDER BY f.service_id, f.wall_clock_time, f.run_id) AS load_id, f.run_id, f.service_id,
       f.batch_size, f.avg_ms AS avg_latency_ms, f.p95_ms AS p95_latency_ms, f.p99_ms AS p99_latency_ms, f.cpu_clean,
       f.tp AS throughput, CAST(coalesce(f.avg_ms > 20, false) AS INTEGER) AS breach,
       CASE WHEN pk.peak = 0 OR f.tp IS NULL THEN NULL ELSE greatest(0.0, 1 - f.tp / pk.peak) END AS rho,
       (2.0 * f.batch_size * 512 * 512) / ((2 * f.batch_size * 512 + 512 * 512) * 4) AS ai,
       NULL AS loaded_at
FROM f LEFT JOIN pk USING (service_id)
