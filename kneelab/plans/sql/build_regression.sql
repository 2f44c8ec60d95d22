{runs}
, c AS (
  SELECT service_id, host, build, batch_size, avg(avg_ms) AS lat FROM runs GROUP BY ALL
), s AS (
  SELECT *, (lat - lag(lat) OVER w) / (batch_size - lag(batch_size) OVER w) AS slope
  FROM c WINDOW w AS (PARTITION BY service_id, host, build ORDER BY batch_size)
), k AS (
  SELECT service_id, host, build, min(batch_size) FILTER (WHERE slope > limit_) AS first_cliff
  FROM (SELECT *, avg(slope) OVER w + 1.5 * stddev_samp(slope) OVER w AS limit_ FROM s WINDOW w AS (PARTITION BY service_id, host, build))
  GROUP BY ALL
), o AS (
  SELECT service_id, host, build, lag(build) OVER w AS previous_build, first_cliff, lag(first_cliff) OVER w AS previous_cliff
  FROM (SELECT service_id, host, build, min(wall_clock_time) AS t FROM runs GROUP BY ALL) JOIN k USING (service_id, host, build)
  WINDOW w AS (PARTITION BY service_id, host ORDER BY t, build)
), d AS (
  SELECT o.service_id, o.host, o.build, count(*) AS n, avg(100 * (c.lat - p.lat) / nullif(p.lat, 0)) AS pct,
         count(*) FILTER (WHERE c.lat > p.lat) AS worse
  FROM o JOIN c ON (c.service_id, c.host, c.build) = (o.service_id, o.host, o.build)
  JOIN c p ON (p.service_id, p.host, p.build, p.batch_size) = (o.service_id, o.host, o.previous_build, c.batch_size)
  WHERE c.lat IS NOT NULL AND p.lat IS NOT NULL
  GROUP BY ALL
)
SELECT o.service_id, o.host, o.build, previous_build, coalesce(n, 0) AS common_points, pct AS latency_change_pct,
       coalesce(worse, 0) AS worse_points, first_cliff, previous_cliff,
       CASE WHEN pct > 0 THEN 'worse' WHEN pct IS NOT NULL THEN 'better' END AS verdict
FROM o LEFT JOIN d USING (service_id, host, build)
