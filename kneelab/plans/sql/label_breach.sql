{runs}
SELECT run_id, service_id, batch_size, avg_ms, p95_ms, p99_ms, coalesce(p95_ms > 20, false) AS breach,
       CASE WHEN p95_ms > 20 THEN 'BREACH' ELSE 'OK' END AS label, coalesce(avg_ms > 20, false) AS mean_breach
FROM runs
