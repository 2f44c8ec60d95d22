, cc AS (
  SELECT service_id, batch_size, avg(avg_ms) AS lat, avg(CASE WHEN avg_ms > 20 THEN 1.0 ELSE 0.0 END) AS rate,
         avg(tp) AS tp
  FROM runs GROUP BY 1, 2
), c1 AS (
  SELECT cc.*, s.cpu_cost_per_hour AS hourly, s.breach_penalty_usd AS penalty, s.daily_requests,
         lat / 1000.0 * s.cpu_cost_per_hour / 3600.0 AS call_cost
  FROM cc LEFT JOIN services s USING (service_id)
), c2 AS (
  SELECT *, call_cost / batch_size AS compute, rate * penalty / batch_size AS pen,
         call_cost / batch_size + rate * penalty / batch_size AS total
  FROM c1
), cost AS (
  SELECT *, (tp / max(tp) OVER (PARTITION BY service_id)) /
            (CASE WHEN max(total) OVER (PARTITION BY service_id) = min(total) OVER (PARTITION BY service_id) THEN 0.0
                  ELSE (total - min(total) OVER (PARTITION BY service_id))
                       / (max(total) OVER (PARTITION BY service_id) - min(total) OVER (PARTITION BY service_id)) END
             + 0.01) AS eff
  FROM c2
)
