{runs}
, m AS (
  SELECT *, median(cpu) OVER (PARTITION BY service_id ORDER BY wall_clock_time, run_id
                              ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS med
  FROM runs
), f AS (
  SELECT *, last_value(med IGNORE NULLS) OVER (PARTITION BY service_id ORDER BY wall_clock_time, run_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fwd,
            first_value(med IGNORE NULLS) OVER (PARTITION BY service_id ORDER BY wall_clock_time, run_id
                                               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS bwd
  FROM m
)
SELECT run_id, service_id, cpu_raw AS cpu_usage, coalesce(med, fwd, bwd) AS cpu_smooth FROM f
