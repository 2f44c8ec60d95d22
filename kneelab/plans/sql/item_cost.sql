{runs}
SELECT run_id, service_id, batch_size, CASE WHEN p95_ms > 20 THEN 1 ELSE 0 END AS breach,
       batch_size * 1e-6 + CASE WHEN p95_ms > 20 THEN 0.05 ELSE 0.0 END AS cost_usd
FROM runs
