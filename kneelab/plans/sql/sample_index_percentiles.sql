-- Per-run p95 / p99 as the sorted sample at zero-based index floor(p * n), clamped to n - 1.
{calls}
, s AS (
  SELECT run_key, any_value(service_id) AS service_id, any_value(batch_size) AS batch_size, count(*) AS n_calls,
         1000.0 * avg(latency_s) AS mean_ms, list_sort(list(latency_s)) AS v
  FROM calls GROUP BY run_key
)
SELECT run_key, service_id, batch_size, n_calls, mean_ms,
       1000.0 * v[least(CAST(floor(0.95 * n_calls) AS BIGINT), n_calls - 1) + 1] AS p95_index_ms,
       1000.0 * v[least(CAST(floor(0.99 * n_calls) AS BIGINT), n_calls - 1) + 1] AS p99_index_ms,
       1000.0 * v[least(CAST(floor(0.95 * n_calls) AS BIGINT), n_calls - 1) + 1] > 20 AS breach_p95
FROM s
