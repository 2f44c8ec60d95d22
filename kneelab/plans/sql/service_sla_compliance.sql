{runs},
j AS (
  SELECT r.service_id, coalesce(s.sla_limit_ms, 20.0) AS sla_limit_ms, s.error_budget, r.p95_ms
  FROM runs r LEFT JOIN services s USING (service_id)
),
g AS (
  SELECT service_id, sla_limit_ms, error_budget, count(*) AS runs,
         count(*) FILTER (WHERE p95_ms > sla_limit_ms) AS breaches,
         count(*) FILTER (WHERE p95_ms > 20.0) AS default_breaches
  FROM j GROUP BY ALL
),
r AS (
  SELECT *, breaches / runs AS breach_rate, default_breaches / runs AS default_breach_rate,
         CASE WHEN error_budget > 0 THEN 100.0 * (breaches / runs) / error_budget END AS budget_used_pct
  FROM g
)
SELECT service_id, sla_limit_ms, runs, breaches, breach_rate, default_breaches, default_breach_rate, error_budget,
       budget_used_pct,
       CASE WHEN budget_used_pct IS NULL THEN 'NO BUDGET' WHEN breach_rate > error_budget THEN 'EXCEEDED' ELSE 'OK' END
         AS status
FROM r
