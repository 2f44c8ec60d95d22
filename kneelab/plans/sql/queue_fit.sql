{runs}
{curve}
, q AS (
  SELECT *, CASE WHEN tp IS NULL THEN NULL
                 ELSE least(greatest(1.0 - tp / max(tp) OVER (PARTITION BY service_id), 0.0), 0.97) END AS rho
  FROM curve
), w AS (SELECT *, rho / (1.0 - rho) AS wait FROM q WHERE tp IS NOT NULL),
m AS (
  SELECT service_id, count(*) FILTER (WHERE wait IS NOT NULL AND lat IS NOT NULL) AS n,
         var_pop(wait) FILTER (WHERE wait IS NOT NULL AND lat IS NOT NULL) AS vx,
         var_pop(lat) FILTER (WHERE wait IS NOT NULL AND lat IS NOT NULL) AS vy,
         covar_pop(wait, lat) FILTER (WHERE wait IS NOT NULL AND lat IS NOT NULL) AS cov,
         avg(wait) FILTER (WHERE wait IS NOT NULL AND lat IS NOT NULL) AS mx,
         avg(lat) FILTER (WHERE wait IS NOT NULL AND lat IS NOT NULL) AS my
  FROM w GROUP BY service_id
), f AS (
  SELECT service_id, n, n >= 2 AND vx > 0 AND vy > 0 AS ok,
         least(greatest(cov / sqrt(vx * vy), -1.0), 1.0) AS r0, cov / vx AS s0, mx, my FROM m
)
SELECT service_id, n, CASE WHEN ok THEN r0 END AS r, CASE WHEN ok THEN s0 END AS slope,
       CASE WHEN ok THEN my - s0 * mx END AS intercept,
       CASE WHEN ok AND abs(r0) > 0.8 THEN 'STRONG' WHEN ok AND abs(r0) > 0.5 THEN 'MODERATE' ELSE 'WEAK' END AS strength
FROM f
