{runs}
{curve}
, g1 AS (
  SELECT *, lag(batch_size) OVER w AS xm, lead(batch_size) OVER w AS xp, lag(lat) OVER w AS ym, lead(lat) OVER w AS yp
  FROM curve WINDOW w AS (PARTITION BY service_id ORDER BY batch_size)
), d1 AS (
  SELECT *, CASE WHEN xm IS NOT NULL AND xp IS NOT NULL THEN
                   ((batch_size - xm) ^ 2 * yp + ((xp - batch_size) ^ 2 - (batch_size - xm) ^ 2) * lat
                    - (xp - batch_size) ^ 2 * ym) / ((batch_size - xm) * (xp - batch_size) * (xp - xm))
                 WHEN xp IS NOT NULL THEN (yp - lat) / (xp - batch_size)
                 WHEN xm IS NOT NULL THEN (lat - ym) / (batch_size - xm) END AS d1
  FROM g1
), g2 AS (
  SELECT *, lag(d1) OVER w AS dm, lead(d1) OVER w AS dp FROM d1 WINDOW w AS (PARTITION BY service_id ORDER BY batch_size)
), d2 AS (
  SELECT *, CASE WHEN xm IS NOT NULL AND xp IS NOT NULL THEN
                   ((batch_size - xm) ^ 2 * dp + ((xp - batch_size) ^ 2 - (batch_size - xm) ^ 2) * d1
                    - (xp - batch_size) ^ 2 * dm) / ((batch_size - xm) * (xp - batch_size) * (xp - xm))
                 WHEN xp IS NOT NULL THEN (dp - d1) / (xp - batch_size)
                 WHEN xm IS NOT NULL THEN (d1 - dm) / (batch_size - xm) END AS d2
  FROM g2
), r AS (
  SELECT *, CASE WHEN coalesce(d2 > avg(d2) OVER s + 0.5 * stddev_samp(d2) OVER s, false) THEN 'Saturated'
                 WHEN coalesce(d2 > avg(d2) OVER s, false) THEN 'Warning' ELSE 'Healthy' END AS raw_zone
  FROM d2 WINDOW s AS (PARTITION BY service_id)
), z AS (
  SELECT *, CASE WHEN row_number() OVER w <= 2 THEN 'Healthy'
                 WHEN raw_zone = 'Saturated' AND NOT coalesce(lag(raw_zone) OVER w = 'Saturated', false) THEN 'Warning'
                 ELSE raw_zone END AS zone
  FROM r WINDOW w AS (PARTITION BY service_id ORDER BY batch_size)
)
SELECT service_id, batch_size, d2, raw_zone, zone,
       min(batch_size) FILTER (WHERE zone = 'Saturated') OVER (PARTITION BY service_id) AS first_saturated
FROM z
