{runs}
{spikes}
, pk AS (
  SELECT service_id, max(m) AS peak FROM (SELECT service_id, batch_size, avg(tp) AS m FROM runs GROUP BY 1, 2)
  GROUP BY 1
), fe AS (
  SELECT sp.service_id, CAST(batch_size AS DOUBLE) AS batch_size, cpu_smooth AS cpu_usage_clean, tp AS throughput,
         cv AS cv_latency, CASE WHEN pk.peak = 0 OR tp IS NULL THEN NULL ELSE greatest(0.0, 1 - tp / pk.peak) END AS rho,
         (2.0 * batch_size * 512 * 512) / ((2 * batch_size * 512 + 512 * 512) * 4) AS ai,
         CAST(avg_ms > 20 AS INTEGER) AS label
  FROM sp LEFT JOIN pk USING (service_id)
), longf AS (
  SELECT service_id,
         unnest([{'f': 'batch_size', 'v': batch_size}, {'f': 'cpu_usage_clean', 'v': cpu_usage_clean},
                 {'f': 'throughput', 'v': throughput}, {'f': 'cv_latency', 'v': cv_latency}, {'f': 'rho', 'v': rho},
                 {'f': 'AI', 'v': ai}], recursive := true)
  FROM fe
), st AS (
  SELECT service_id, f AS feature, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min,
         quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
  FROM longf GROUP BY ALL
), bal AS (SELECT service_id, avg(label) AS positive_share FROM fe GROUP BY 1)
SELECT st.*, positive_share, coalesce(positive_share < 0.15 OR positive_share > 0.85, false) AS imbalanced
FROM st LEFT JOIN bal USING (service_id)
