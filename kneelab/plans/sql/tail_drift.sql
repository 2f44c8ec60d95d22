{runs}
{curve}
, d AS (
  SELECT service_id, batch_size, p99,
         CASE WHEN lag(p99) OVER w = 0 THEN NULL ELSE p99 / lag(p99) OVER w - 1 END AS drift
  FROM curve WINDOW w AS (PARTITION BY service_id ORDER BY batch_size)
)
SELECT service_id, batch_size, p99 AS p99_latency_ms, drift, coalesce(drift > 0.2, false) AS drifting FROM d
