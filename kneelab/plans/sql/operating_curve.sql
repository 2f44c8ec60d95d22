{runs}
SELECT service_id, batch_size, count(*) AS runs, avg(avg_ms) AS avg_latency_ms, avg(p95_ms) AS p95_latency_ms,
       avg(p99_ms) AS p99_latency_ms, avg(tp) AS throughput, avg(cpu_raw) AS cpu_usage, avg(mem) AS memory_usage,
       avg(cv) AS cv_latency, 100.0 * avg(CASE WHEN p95_ms > 20 THEN 1.0 ELSE 0.0 END) AS breach_pct
FROM runs GROUP BY service_id, batch_size
