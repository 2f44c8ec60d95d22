{runs}
, f AS (
  SELECT *, last_value(cpu IGNORE NULLS) OVER (PARTITION BY service_id ORDER BY wall_clock_time, run_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpu_filled
  FROM runs
), c AS (
  SELECT service_id, batch_size, avg(avg_ms) AS lat, avg(cpu_filled) AS cpu FROM f GROUP BY service_id, batch_size
), g AS (
  SELECT *, lat / nullif(lag(lat) OVER w, 0) - 1 AS g_lat, cpu / nullif(lag(cpu) OVER w, 0) - 1 AS g_cpu
  FROM c WINDOW w AS (PARTITION BY service_id ORDER BY batch_size)
)
SELECT service_id, min(batch_size) FILTER (WHERE g_lat > 0.05 AND g_cpu > 0.05) AS crossover_batch
FROM g GROUP BY service_id
