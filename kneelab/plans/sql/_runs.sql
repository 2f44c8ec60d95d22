-- Shared prefix: prepared runs (ms latencies, NaN as NULL, CPU zero as NULL in cpu, kept in cpu_raw).
-- NaN is found through its text form: some DuckDB versions fold isnan() to false from Parquet statistics.
WITH runs AS (
  SELECT run_id, service_id, host, build, wall_clock_time, batch_size, repeat_index,
         CASE WHEN (lower(CAST(avg_latency AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE avg_latency * 1000.0 END AS avg_ms,
         CASE WHEN (lower(CAST(p95_latency AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE p95_latency * 1000.0 END AS p95_ms,
         CASE WHEN (lower(CAST(p99_latency AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE p99_latency * 1000.0 END AS p99_ms,
         CASE WHEN (lower(CAST(latency_std AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE latency_std * 1000.0 END AS std_ms,
         CASE WHEN (lower(CAST(cv_latency AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE cv_latency END AS cv,
         CASE WHEN (lower(CAST(throughput AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE throughput END AS tp,
         CASE WHEN (lower(CAST(cpu_usage AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE cpu_usage END AS cpu_raw,
         CASE WHEN (lower(CAST(cpu_usage AS VARCHAR)) IN ('nan', '-nan')) OR cpu_usage = 0 THEN NULL ELSE cpu_usage END AS cpu,
         CASE WHEN (lower(CAST(memory_usage AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE memory_usage END AS mem,
         lower(regexp_replace(scenario, '^\s+|\s+$', '', 'g')) AS scenario,
         lower(regexp_replace(regime, '^\s+|\s+$', '', 'g')) AS regime
  FROM load_runs
)
