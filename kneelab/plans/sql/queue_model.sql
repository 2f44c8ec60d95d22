{runs}
{curve}
, q AS (
  SELECT *, CASE WHEN tp IS NULL THEN NULL
                 ELSE least(greatest(1.0 - tp / max(tp) OVER (PARTITION BY service_id), 0.0), 0.97) END AS rho
  FROM curve
), w AS (SELECT *, rho / (1.0 - rho) AS wait FROM q)
SELECT service_id, batch_size, rho, wait,
       CASE WHEN wait IS NULL OR max(wait) OVER s = min(wait) OVER s THEN NULL
            ELSE (wait - min(wait) OVER s) / (max(wait) OVER s - min(wait) OVER s) * 1.0 END AS wait_scaled,
       CASE WHEN lat IS NULL OR max(lat) OVER s = min(lat) OVER s THEN NULL
            ELSE (lat - min(lat) OVER s) / (max(lat) OVER s - min(lat) OVER s) * 1.0 END AS latency_scaled
FROM w WINDOW s AS (PARTITION BY service_id)
