{runs}
{corr}
SELECT service_id, metric_b AS metric, r,
       CASE WHEN abs(r) > 0.7 THEN 'STRONG' WHEN abs(r) > 0.4 THEN 'MODERATE' ELSE 'WEAK' END AS strength,
       CASE WHEN r > 0 THEN 'positive' WHEN r < 0 THEN 'negative' ELSE 'none' END AS direction,
       CAST(row_number() OVER (PARTITION BY service_id ORDER BY abs(r) DESC, metric_b) AS INTEGER) AS rank
FROM cm WHERE metric_a = 'avg_latency_ms' AND metric_b <> 'avg_latency_ms' AND r IS NOT NULL
