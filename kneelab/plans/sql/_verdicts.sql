-- Shared prefix: curve with rolling-median CPU, latency acceleration, the bottleneck signals and the six alarms.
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
), vc AS (
  SELECT service_id, batch_size, avg(avg_ms) AS lat, avg(tp) AS tp, avg(cpu_smooth) AS cpu, avg(cv) AS cv,
         100.0 * avg(CASE WHEN p95_ms > 20 THEN 1.0 ELSE 0.0 END) AS breach_pct
  FROM sm GROUP BY service_id, batch_size
), vg1 AS (
  SELECT *, lag(batch_size) OVER w AS xm, lead(batch_size) OVER w AS xp, lag(lat) OVER w AS ym, lead(lat) OVER w AS yp
  FROM vc WINDOW w AS (PARTITION BY service_id ORDER BY batch_size)
), vd1 AS (
  SELECT *, CASE WHEN xm IS NOT NULL AND xp IS NOT NULL THEN
                   ((batch_size - xm) ^ 2 * yp + ((xp - batch_size) ^ 2 - (batch_size - xm) ^ 2) * lat
                    - (xp - batch_size) ^ 2 * ym) / ((batch_size - xm) * (xp - batch_size) * (xp - xm))
                 WHEN xp IS NOT NULL THEN (yp - lat) / (xp - batch_size)
                 WHEN xm IS NOT NULL THEN (lat - ym) / (batch_size - xm) END AS d1
  FROM vg1
), vg2 AS (
  SELECT *, lag(d1) OVER w AS dm, lead(d1) OVER w AS dp FROM vd1 WINDOW w AS (PARTITION BY service_id ORDER BY batch_size)
), vd2 AS (
  SELECT *, CASE WHEN xm IS NOT NULL AND xp IS NOT NULL THEN
                   ((batch_size - xm) ^ 2 * dp + ((xp - batch_size) ^ 2 - (batch_size - xm) ^ 2) * d1
                    - (xp - batch_size) ^ 2 * dm) / ((batch_size - xm) * (xp - batch_size) * (xp - xm))
                 WHEN xp IS NOT NULL THEN (dp - d1) / (xp - batch_size)
                 WHEN xm IS NOT NULL THEN (d1 - dm) / (batch_size - xm) END AS d2
  FROM vg2
), sig AS (
  SELECT *, 100.0 - 100.0 * tp / max(tp) OVER s AS collapse, lat / min(lat) OVER s AS growth,
         avg(d2) OVER s + 1.5 * stddev_samp(d2) OVER s AS d2_limit
  FROM vd2 WINDOW s AS (PARTITION BY service_id)
), al AS (
  SELECT *, coalesce(collapse > 35, false) AS a_t, coalesce(growth > 1.8, false) AS a_l,
         coalesce(cpu > 75, false) AS a_c, coalesce(cv > 0.35, false) AS a_v,
         coalesce(breach_pct > 50, false) AS a_s, coalesce(d2 > d2_limit, false) AS a_n
  FROM sig
), vs AS (
  SELECT *, CAST(a_t AS INTEGER) + CAST(a_l AS INTEGER) + CAST(a_c AS INTEGER) + CAST(a_v AS INTEGER)
            + CAST(a_s AS INTEGER) + CAST(a_n AS INTEGER) AS n_alarms
  FROM al
)
, vv AS (
  SELECT *,
         CASE WHEN n_alarms = 0 AND breach_pct = 0 THEN 'healthy'
              WHEN a_t AND a_l THEN 'throughput_collapse'
              WHEN a_n AND a_l AND NOT a_c THEN 'computation_scaling'
              WHEN a_c AND a_l THEN 'cpu_saturation'
              WHEN a_v AND NOT a_c THEN 'scheduling_noise'
              WHEN n_alarms > 0 THEN 'degrading' ELSE 'low_risk' END AS bottleneck_type,
         CASE WHEN n_alarms = 0 AND breach_pct = 0 THEN 'healthy'
              WHEN a_t AND a_l THEN CASE WHEN a_s THEN 'critical' ELSE 'high' END
              WHEN a_n AND a_l AND NOT a_c THEN 'high'
              WHEN a_c AND a_l THEN CASE WHEN coalesce(cpu > 90, false) THEN 'critical' ELSE 'high' END
              WHEN a_v AND NOT a_c THEN CASE WHEN coalesce(breach_pct < 50, false) THEN 'medium' ELSE 'high' END
              WHEN n_alarms > 0 THEN CASE WHEN n_alarms = 1 THEN 'medium' ELSE 'high' END ELSE 'low' END AS severity,
         CASE WHEN n_alarms = 0 AND breach_pct = 0 THEN 'high'
              WHEN a_t AND a_l THEN CASE WHEN n_alarms >= 3 THEN 'high' ELSE 'medium' END
              WHEN a_n AND a_l AND NOT a_c THEN CASE WHEN a_s THEN 'high' ELSE 'medium' END
              WHEN a_c AND a_l THEN CASE WHEN a_t THEN 'high' ELSE 'medium' END
              WHEN a_v AND NOT a_c THEN 'medium'
              WHEN n_alarms > 0 THEN 'low' ELSE 'medium' END AS confidence,
         CASE WHEN a_t AND a_l THEN 'throughput_collapse' WHEN a_c AND a_l THEN 'cpu_saturation'
              WHEN a_v AND NOT a_c THEN 'scheduling_noise' WHEN coalesce(collapse > 20, false) THEN 'degrading'
              ELSE 'healthy' END AS quick_type,
         CASE WHEN a_t AND a_l THEN CASE WHEN a_s THEN 'critical' ELSE 'high' END WHEN a_c AND a_l THEN 'high'
              WHEN a_v AND NOT a_c THEN 'medium' WHEN coalesce(collapse > 20, false) THEN 'medium'
              ELSE 'low' END AS quick_severity
  FROM vs
)
