{runs}
{curve}
, s AS (
  SELECT *, (lat - lag(lat) OVER w) / (batch_size - lag(batch_size) OVER w) AS slope
  FROM curve WINDOW w AS (PARTITION BY service_id ORDER BY batch_size)
), t AS (
  SELECT *, CASE WHEN slope > avg(slope) OVER (PARTITION BY service_id)
                       + 1.5 * stddev_samp(slope) OVER (PARTITION BY service_id) THEN 1 ELSE 0 END AS cliff
  FROM s
), f AS (
  SELECT *, min(CASE WHEN cliff = 1 THEN batch_size END) OVER (PARTITION BY service_id) AS first_cliff FROM t
)
SELECT service_id, batch_size, CASE WHEN batch_size >= first_cliff THEN 1 ELSE 0 END AS saturated, first_cliff FROM f
