{runs}
SELECT service_id, batch_size, avg(avg_ms) AS avg_latency_ms, avg(p95_ms) AS p95_latency_ms, avg(p99_ms) AS p99_latency_ms,
       avg(tp) AS avg_throughput, avg(cpu_raw) AS avg_cpu_pct,
       100.0 * avg(CASE WHEN p95_ms > 20 THEN 1.0 ELSE 0.0 END) AS breach_rate_pct,
       avg(batch_size * 1e-6 + CASE WHEN p95_ms > 20 THEN 0.05 ELSE 0.0 END) AS avg_cost_usd,
       CASE WHEN batch_size <= 96 THEN 'Safe' WHEN batch_size <= 128 THEN 'Warning' ELSE 'Danger' END AS regime
FROM runs GROUP BY 1, 2
