-- Shared prefix: runs with the rolling-median patched CPU and the CPU spike flag (patched CPU above 75).
, m AS (
  SELECT *, median(cpu) OVER (PARTITION BY service_id ORDER BY wall_clock_time, run_id
                              ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS med
  FROM runs
), sm AS (
  SELECT *, coalesce(med,
                     last_value(med IGNORE NULLS) OVER (PARTITION BY service_id ORDER BY wall_clock_time, run_id
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                     first_value(med IGNORE NULLS) OVER (PARTITION BY service_id ORDER BY wall_clock_time, run_id
                                                         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS cpu_smooth
  FROM m
), sp AS (
  SELECT *, coalesce(cpu, cpu_smooth) AS cpu_patched, coalesce(coalesce(cpu, cpu_smooth) > 75, false) AS spike FROM sm
)
