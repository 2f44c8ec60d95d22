{runs}
, m AS (
  SELECT *, median(cpu) OVER (PARTITION BY service_id ORDER BY wall_clock_time, run_id
                              ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS med
  FROM runs
), f AS (
  SELECT *, coalesce(med,
            last_value(med IGNORE NULLS) OVER (PARTITION BY service_id ORDER BY wall_clock_time, run_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
            first_value(med IGNORE NULLS) OVER (PARTITION BY service_id ORDER BY wall_clock_time, run_id
                                               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS smooth
  FROM m
)
SELECT service_id, count(*) AS runs, count(*) FILTER (WHERE cpu IS NULL) AS repaired, avg(cpu_raw) AS mean_raw,
       avg(coalesce(cpu, smooth)) AS mean_patched
FROM f GROUP BY service_id
