{runs}
{curve}
, s AS (
  SELECT *, (lat - lag(lat) OVER w) / (batch_size - lag(batch_size) OVER w) AS slope
  FROM curve WINDOW w AS (PARTITION BY service_id ORDER BY batch_size)
), t AS (
  SELECT *, avg(slope) OVER (PARTITION BY service_id) + 1.5 * stddev_samp(slope) OVER (PARTITION BY service_id) AS threshold
  FROM s
)
SELECT service_id, batch_size, lat AS avg_latency_ms, slope, threshold,
       CASE WHEN slope > threshold THEN 1 ELSE 0 END AS cliff
FROM t
