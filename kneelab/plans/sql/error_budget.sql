{runs}
, g AS (
  SELECT service_id, batch_size, 'batch' AS scope, count(*) AS runs, sum(CASE WHEN p95_ms > 20 THEN 1 ELSE 0 END) AS breaches
  FROM runs GROUP BY 1, 2
  UNION ALL
  SELECT service_id, NULL, 'service', count(*), sum(CASE WHEN p95_ms > 20 THEN 1 ELSE 0 END) FROM runs GROUP BY 1
), u AS (
  SELECT g.*, breaches * 1.0 / runs AS rate,
         CASE WHEN s.error_budget = 0 OR s.error_budget IS NULL THEN NULL
              ELSE least(greatest(breaches * 1.0 / runs / s.error_budget * 100, 0), 1000) END AS budget_used_pct
  FROM g LEFT JOIN services s USING (service_id)
)
SELECT *, CASE WHEN round_even(budget_used_pct, 1) > 0.1 THEN 'EXCEEDED' ELSE 'OK' END AS status FROM u
