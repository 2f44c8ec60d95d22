{timed},
w AS (
  SELECT service_id, CAST(date_trunc('week', event_time) AS DATE) AS week, count(*) AS events, count(*) FILTER (WHERE breach) AS breaches,
         avg(latency_ms) AS latency_ms,
         sum(latency_ms / 1000 * cpu_cost_per_hour / 3600 + CASE WHEN breach THEN breach_penalty_usd ELSE 0 END) AS cost_usd,
         any_value(owner_team) AS owner_team, any_value(error_budget) AS budget
  FROM timed LEFT JOIN services USING (service_id) GROUP BY 1, 2
), i AS (
  SELECT service_id, CAST(date_trunc('week', event_time) AS DATE) AS week, count(*) AS incidents
  FROM (
    SELECT *, lag(breach) OVER (PARTITION BY service_id ORDER BY event_time, event_id) AS before
    FROM (SELECT DISTINCT ON (event_id) *, latency_ms > 20 AND NOT (lower(CAST(latency_ms AS VARCHAR)) IN ('nan', '-nan')) AS breach
          FROM telemetry_stream)
  )
  WHERE breach AND NOT coalesce(before, false) GROUP BY 1, 2
)
SELECT w.service_id, w.week, w.owner_team, w.events, w.breaches, least(100 * w.breaches / w.events / nullif(w.budget, 0), 1000) AS budget_used_pct,
       w.latency_ms, 100 * (w.latency_ms - b.latency_ms) / nullif(b.latency_ms, 0) AS latency_change_pct,
       coalesce(i.incidents, 0) AS incidents, w.cost_usd
FROM w LEFT JOIN i ON i.service_id = w.service_id AND i.week = w.week
LEFT JOIN w b ON b.service_id = w.service_id AND b.week = w.week - 7
