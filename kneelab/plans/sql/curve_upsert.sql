-- The curve table after all runs are merged: the operating curve over distinct run ids.
WITH runs AS (
  SELECT DISTINCT ON (run_id) service_id, batch_size,
         CASE WHEN (lower(CAST(avg_latency AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE avg_latency * 1000.0 END AS avg_ms,
         CASE WHEN (lower(CAST(p95_latency AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE p95_latency * 1000.0 END AS p95_ms,
         CASE WHEN (lower(CAST(p99_latency AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE p99_latency * 1000.0 END AS p99_ms,
         CASE WHEN (lower(CAST(throughput AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE throughput END AS tp
  FROM load_runs
)
SELECT service_id, batch_size, count(*) AS runs, avg(avg_ms) AS avg_latency_ms, avg(p95_ms) AS p95_latency_ms,
       avg(p99_ms) AS p99_latency_ms, avg(tp) AS throughput,
       100.0 * avg(CASE WHEN p95_ms > 20 THEN 1.0 ELSE 0.0 END) AS breach_pct
FROM runs GROUP BY service_id, batch_size
