{runs}
{spikes}
, g AS (
  SELECT service_id, avg(avg_ms) FILTER (WHERE spike) AS spike_ms, avg(avg_ms) FILTER (WHERE NOT spike) AS clean_ms,
         count(*) FILTER (WHERE cpu_raw IS NOT NULL AND avg_ms IS NOT NULL) AS n1,
         covar_pop(cpu_raw, avg_ms) FILTER (WHERE cpu_raw IS NOT NULL AND avg_ms IS NOT NULL) AS c1,
         stddev_pop(cpu_raw) FILTER (WHERE cpu_raw IS NOT NULL AND avg_ms IS NOT NULL) AS sx1,
         stddev_pop(avg_ms) FILTER (WHERE cpu_raw IS NOT NULL AND avg_ms IS NOT NULL) AS sy1,
         count(*) FILTER (WHERE cpu_patched IS NOT NULL AND avg_ms IS NOT NULL) AS n2,
         covar_pop(cpu_patched, avg_ms) FILTER (WHERE cpu_patched IS NOT NULL AND avg_ms IS NOT NULL) AS c2,
         stddev_pop(cpu_patched) FILTER (WHERE cpu_patched IS NOT NULL AND avg_ms IS NOT NULL) AS sx2,
         stddev_pop(avg_ms) FILTER (WHERE cpu_patched IS NOT NULL AND avg_ms IS NOT NULL) AS sy2
  FROM sp GROUP BY service_id
)
SELECT service_id, spike_ms, clean_ms, spike_ms - clean_ms AS delta_ms,
       100.0 * ((spike_ms - clean_ms) / nullif(clean_ms, 0)) AS delta_pct,
       CASE WHEN n1 >= 2 AND sx1 > 0 AND sy1 > 0 THEN least(greatest(c1 / (sx1 * sy1), -1.0), 1.0) END AS r_raw,
       CASE WHEN n2 >= 2 AND sx2 > 0 AND sy2 > 0 THEN least(greatest(c2 / (sx2 * sy2), -1.0), 1.0) END AS r_clean
FROM g
