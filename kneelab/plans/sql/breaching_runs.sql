{runs}
, f AS (
  SELECT *, last_value(cpu IGNORE NULLS) OVER (PARTITION BY service_id ORDER BY wall_clock_time, run_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpu_clean
  FROM runs
)
SELECT service_id, CAST(row_number() OVER (PARTITION BY service_id ORDER BY avg_ms DESC, run_id) AS INTEGER) AS pos,
       run_id, batch_size, avg_ms AS avg_latency_ms, p95_ms AS p95_latency_ms, cpu_clean
FROM f WHERE avg_ms > 20
