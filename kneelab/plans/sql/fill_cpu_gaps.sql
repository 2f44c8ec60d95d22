{runs}
, f AS (
  SELECT *, last_value(cpu IGNORE NULLS) OVER (PARTITION BY service_id ORDER BY wall_clock_time, run_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpu_filled
  FROM runs
)
SELECT run_id, service_id, wall_clock_time, cpu_raw AS cpu_usage, cpu_filled,
       cpu IS NULL AND cpu_filled IS NOT NULL AS filled
FROM f
