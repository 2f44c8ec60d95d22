{runs}
{curve}
, s AS (
  SELECT *,
         least(greatest(p95 / 20.0, 0.0), 1.0) AS s_p95,
         least(greatest(CASE WHEN max(lat) OVER w = min(lat) OVER w THEN 0.0
                             ELSE (lat - min(lat) OVER w) / (max(lat) OVER w - min(lat) OVER w) END, 0.0), 1.0) AS s_lat,
         least(greatest((p99 - lat) / nullif(lat, 0), 0.0), 1.0) AS s_tail,
         least(greatest(1.0 - tp / nullif(max(tp) OVER w, 0), 0.0), 1.0) AS s_tp
  FROM curve WINDOW w AS (PARTITION BY service_id)
), r AS (
  SELECT *, 0.35 * s_p95 + 0.30 * s_lat + 0.20 * s_tail + 0.15 * s_tp AS raw FROM s
), k AS (
  SELECT *, max(raw) OVER w AS top,
         first_value(batch_size) OVER (PARTITION BY service_id ORDER BY raw DESC NULLS LAST, batch_size
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS cliff_x
  FROM r WINDOW w AS (PARTITION BY service_id)
), q AS (
  SELECT *, CASE WHEN top = 0 THEN 0.0 ELSE round_even(100.0 * raw / top, 1) END AS risk FROM k
)
SELECT service_id, batch_size, raw, risk,
       CASE WHEN risk >= 70 THEN 'Critical' WHEN risk >= 40 THEN 'Caution' ELSE 'Safe' END AS band,
       coalesce(top IS NOT NULL AND batch_size = cliff_x, false) AS cliff
FROM q
