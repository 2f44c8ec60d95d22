{runs}
, rr AS (
  SELECT service_id, regime, round(avg(avg_ms), 2) AS latency, round(avg(p99_ms), 2) AS p99,
         round(avg(tp), 2) AS throughput, round(100.0 * avg(CASE WHEN p95_ms > 20 THEN 1.0 ELSE 0.0 END), 2) AS breach_rate
  FROM runs WHERE regime IS NOT NULL GROUP BY 1, 2
), l AS (
  SELECT service_id,
         unnest([{'metric': 'latency', 'v': latency}, {'metric': 'p99', 'v': p99},
                 {'metric': 'throughput', 'v': throughput}, {'metric': 'breach_rate', 'v': breach_rate}],
                recursive := true), regime
  FROM rr
), w AS (
  SELECT service_id, metric, max(v) FILTER (WHERE regime = 'light_load') AS light,
         max(v) FILTER (WHERE regime = 'heavy_load') AS heavy
  FROM l GROUP BY ALL
), both_ AS (
  SELECT service_id FROM rr GROUP BY service_id
  HAVING count(*) FILTER (WHERE regime = 'light_load') > 0 AND count(*) FILTER (WHERE regime = 'heavy_load') > 0
)
SELECT service_id, metric, light, heavy, heavy - light AS gap, 100.0 * ((heavy - light) / nullif(light, 0)) AS gap_pct,
       coalesce(CASE WHEN metric = 'throughput' THEN heavy - light < 0 ELSE heavy - light > 0 END, false) AS worse
FROM w JOIN both_ USING (service_id)
