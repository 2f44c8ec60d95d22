{runs},
v AS (SELECT run_id, service_id, batch_size, avg_ms FROM runs WHERE avg_ms IS NOT NULL),
g AS (
  SELECT service_id, batch_size, avg(avg_ms) AS mu, stddev_samp(avg_ms) AS sd,
         quantile_cont(avg_ms, 0.25) AS q1, quantile_cont(avg_ms, 0.75) AS q3
  FROM v GROUP BY service_id, batch_size
),
z AS (
  SELECT v.run_id, v.service_id, v.batch_size, CASE WHEN g.sd <> 0 THEN (v.avg_ms - g.mu) / g.sd END AS z,
         v.avg_ms < g.q1 - 1.5 * (g.q3 - g.q1) OR v.avg_ms > g.q3 + 1.5 * (g.q3 - g.q1) AS iqr_outlier
  FROM v JOIN g USING (service_id, batch_size)
)
SELECT run_id, service_id, batch_size, z, coalesce(abs(z) > 3, false) AS z_outlier, iqr_outlier,
       coalesce(abs(z) > 3, false) OR iqr_outlier AS anomaly
FROM z
