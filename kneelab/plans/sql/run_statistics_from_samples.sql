-- One statistics row per run from its distinct timed calls.
{calls}
SELECT run_key, any_value(service_id) AS service_id, any_value(host) AS host, any_value(batch_size) AS batch_size,
       min(started_at) AS started_at, count(*) AS n_calls, avg(latency_s) AS avg_latency,
       quantile_cont(latency_s, 0.95) AS p95_latency, quantile_cont(latency_s, 0.99) AS p99_latency,
       stddev_pop(latency_s) AS latency_std,
       CASE WHEN avg(latency_s) <> 0 THEN stddev_pop(latency_s) / avg(latency_s) END AS cv_latency,
       CASE WHEN avg(latency_s) <> 0 THEN 1.0 / avg(latency_s) END AS throughput
FROM calls GROUP BY run_key
