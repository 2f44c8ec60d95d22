{runs}
SELECT service_id, regime, 'regime' AS scope, NULL AS batch_size, count(*) AS runs, round(avg(avg_ms), 2) AS mean_latency_ms,
       round(avg(p99_ms), 2) AS mean_p99_ms, round(avg(tp), 2) AS mean_throughput,
       round(100.0 * avg(CASE WHEN p95_ms > 20 THEN 1.0 ELSE 0.0 END), 2) AS breach_pct
FROM runs WHERE regime IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT service_id, regime, 'point', batch_size, count(*), avg(avg_ms), avg(p99_ms), avg(tp),
       100.0 * avg(CASE WHEN p95_ms > 20 THEN 1.0 ELSE 0.0 END)
FROM runs WHERE regime IS NOT NULL GROUP BY 1, 2, 4
