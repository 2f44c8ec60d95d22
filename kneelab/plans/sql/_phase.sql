-- Shared prefix: order parameter phi, its derivative over batch size, the critical batch size and the phase.
, p0 AS (
  SELECT *, tp / max(tp) OVER (PARTITION BY service_id) AS phi_pure FROM curve
), p1 AS (
  SELECT *, phi_pure * (1.0 - cv) AS phi FROM p0
), pg AS (
  SELECT *, lag(batch_size) OVER w AS xm, lead(batch_size) OVER w AS xp, lag(phi) OVER w AS ym, lead(phi) OVER w AS yp
  FROM p1 WINDOW w AS (PARTITION BY service_id ORDER BY batch_size)
), pd AS (
  SELECT *, CASE WHEN xm IS NOT NULL AND xp IS NOT NULL THEN
                   ((batch_size - xm) ^ 2 * yp + ((xp - batch_size) ^ 2 - (batch_size - xm) ^ 2) * phi
                    - (xp - batch_size) ^ 2 * ym) / ((batch_size - xm) * (xp - batch_size) * (xp - xm))
                 WHEN xp IS NOT NULL THEN (yp - phi) / (xp - batch_size)
                 WHEN xm IS NOT NULL THEN (phi - ym) / (batch_size - xm) END AS dphi
  FROM pg
), pc AS (
  SELECT *, first_value(CASE WHEN dphi IS NOT NULL THEN batch_size END) OVER (
              PARTITION BY service_id ORDER BY dphi NULLS LAST, batch_size
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS critical_batch
  FROM pd
), ph AS (
  SELECT *, CASE WHEN coalesce(batch_size < critical_batch, false) THEN 'ordered' ELSE 'disordered' END AS phase
  FROM pc
)
