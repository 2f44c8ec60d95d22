{runs}
, b AS (
  SELECT service_id, batch_size, count(*) AS runs, sum(CASE WHEN p95_ms > 20 THEN 1 ELSE 0 END) AS breaches,
         avg(p95_ms) AS mean_p95_ms, max(p95_ms) AS max_p95_ms
  FROM runs GROUP BY 1, 2
)
SELECT service_id, batch_size, runs, breaches, 100.0 * breaches / runs AS breach_rate_pct, mean_p95_ms, max_p95_ms,
       mean_p95_ms - 20 AS p95_excess_ms,
       CASE WHEN round_even(100.0 * breaches / runs, 1) >= 50 THEN 'Critical'
            WHEN round_even(100.0 * breaches / runs, 1) >= 10 THEN 'Warning' ELSE 'Safe' END AS risk
FROM b
