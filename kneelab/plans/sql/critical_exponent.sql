{runs}
{curve}
{phase}
, pts AS (
  SELECT service_id, ln(critical_batch - batch_size) AS lx, ln(phi) AS ly FROM ph WHERE phase = 'ordered' AND phi > 0
), m AS (
  SELECT service_id, count(*) FILTER (WHERE lx IS NOT NULL AND ly IS NOT NULL) AS n,
         var_pop(lx) FILTER (WHERE lx IS NOT NULL AND ly IS NOT NULL) AS vx,
         var_pop(ly) FILTER (WHERE lx IS NOT NULL AND ly IS NOT NULL) AS vy,
         covar_pop(lx, ly) FILTER (WHERE lx IS NOT NULL AND ly IS NOT NULL) AS cov,
         avg(lx) FILTER (WHERE lx IS NOT NULL AND ly IS NOT NULL) AS mx,
         avg(ly) FILTER (WHERE lx IS NOT NULL AND ly IS NOT NULL) AS my
  FROM pts GROUP BY service_id
), s AS (SELECT DISTINCT service_id FROM ph),
f AS (
  SELECT s.service_id, coalesce(m.n, 0) AS n, m.n >= 3 AND m.vx > 0 AS ok, m.cov / m.vx AS b, m.mx, m.my,
         m.cov * m.cov / nullif(m.vx * m.vy, 0) AS r2_0
  FROM s LEFT JOIN m USING (service_id)
)
SELECT service_id, n, CASE WHEN ok THEN b END AS beta, CASE WHEN ok THEN my - b * mx END AS ln_a,
       CASE WHEN ok THEN r2_0 END AS r2, coalesce(CASE WHEN ok THEN r2_0 END > 0.8, false) AS strong
FROM f
