-- Shared prefix: guarded Pearson r and pair count for every ordered pair of nine run metrics per service.
, f AS (
  SELECT *, last_value(cpu IGNORE NULLS) OVER (PARTITION BY service_id ORDER BY wall_clock_time, run_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpu_filled
  FROM runs
), longm AS (
  SELECT run_id, service_id,
         unnest([{'m': 'batch_size', 'v': CAST(batch_size AS DOUBLE)}, {'m': 'avg_latency_ms', 'v': avg_ms},
                 {'m': 'p95_latency_ms', 'v': p95_ms}, {'m': 'p99_latency_ms', 'v': p99_ms},
                 {'m': 'latency_std_ms', 'v': std_ms}, {'m': 'cv_latency', 'v': cv}, {'m': 'throughput', 'v': tp},
                 {'m': 'cpu_usage', 'v': cpu_filled}, {'m': 'memory_usage', 'v': mem}], recursive := true)
  FROM f
), pairs AS (
  SELECT a.service_id, a.m AS metric_a, b.m AS metric_b, a.v AS x, b.v AS y
  FROM longm a JOIN longm b ON a.run_id = b.run_id
), corr AS (
  SELECT service_id, metric_a, metric_b,
         count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
         covar_pop(x, y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS cov,
         stddev_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS sx,
         stddev_pop(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS sy
  FROM pairs GROUP BY ALL
), cm AS (
  SELECT service_id, metric_a, metric_b, n,
         CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN
           CASE WHEN metric_a = metric_b THEN 1.0 ELSE least(greatest(cov / (sx * sy), -1.0), 1.0) END END AS r
  FROM corr
)
