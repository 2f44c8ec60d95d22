{runs}
{curve}
, r AS (
  SELECT service_id, count(*) AS runs,
         CASE WHEN count(*) FILTER (WHERE tp IS NOT NULL AND avg_ms IS NOT NULL) >= 2
               AND var_pop(tp) FILTER (WHERE avg_ms IS NOT NULL) > 0 AND var_pop(avg_ms) FILTER (WHERE tp IS NOT NULL) > 0
              THEN corr(tp, avg_ms) END AS r_throughput
  FROM runs GROUP BY 1
), k AS (
  SELECT service_id, count(*) AS points, max(tp) AS peak_throughput,
         arg_min(batch_size, [-tp, batch_size]) FILTER (WHERE tp IS NOT NULL) AS peak_batch,
         min(lat) AS min_latency_ms, arg_min(batch_size, [lat, batch_size]) FILTER (WHERE lat IS NOT NULL) AS min_batch,
         max(lat) AS max_latency_ms, arg_min(batch_size, [-lat, batch_size]) FILTER (WHERE lat IS NOT NULL) AS max_batch,
         max(lat) / min(lat) AS growth, max(tp) / arg_max(tp, batch_size) AS collapse,
         coalesce(list_sort(list(batch_size) FILTER (WHERE breach_pct = 0)), []) AS safe_batches,
         coalesce(list_sort(list(batch_size) FILTER (WHERE breach_pct >= 50)), []) AS critical_batches
  FROM curve GROUP BY 1
)
SELECT r.service_id, runs, points, peak_throughput, peak_batch, min_latency_ms, min_batch, max_latency_ms, max_batch,
       growth, collapse, safe_batches, critical_batches, r_throughput
FROM r JOIN k USING (service_id)
