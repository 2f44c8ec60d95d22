{runs}
SELECT service_id, CASE WHEN batch_size <= 64 THEN 'Small' WHEN batch_size <= 192 THEN 'Medium' ELSE 'Large' END AS size_group,
       count(*) AS runs, sum(CASE WHEN avg_ms > 20 THEN 1 ELSE 0 END) AS breaches,
       100.0 * sum(CASE WHEN avg_ms > 20 THEN 1 ELSE 0 END) / count(*) AS breach_rate_pct, avg(avg_ms) AS mean_latency_ms
FROM runs GROUP BY 1, 2
