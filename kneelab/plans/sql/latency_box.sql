{runs}
{spikes}
, v AS (SELECT service_id, batch_size, spike, avg_ms FROM sp WHERE avg_ms IS NOT NULL),
q AS (
  SELECT service_id, batch_size, spike, count(*) AS n, quantile_cont(avg_ms, 0.25) AS q1,
         quantile_cont(avg_ms, 0.5) AS median, quantile_cont(avg_ms, 0.75) AS q3
  FROM v GROUP BY ALL
)
SELECT q.service_id, q.batch_size, q.spike, q.n, q.q1, q.median, q.q3,
       min(v.avg_ms) FILTER (WHERE v.avg_ms >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low_whisker,
       max(v.avg_ms) FILTER (WHERE v.avg_ms <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high_whisker,
       count(*) FILTER (WHERE v.avg_ms < q.q1 - 1.5 * (q.q3 - q.q1) OR v.avg_ms > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v USING (service_id, batch_size, spike)
GROUP BY q.service_id, q.batch_size, q.spike, q.n, q.q1, q.median, q.q3
