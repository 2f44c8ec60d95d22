{runs}
SELECT run_id, service_id, host, build, wall_clock_time, batch_size, repeat_index, avg_ms AS avg_latency_ms,
       p95_ms AS p95_latency_ms, p99_ms AS p99_latency_ms, std_ms AS std_latency_ms, cv AS cv_latency,
       tp AS throughput, cpu AS cpu_usage, mem AS memory_usage, scenario, regime, coalesce(p95_ms > 20, false) AS breach
FROM runs
