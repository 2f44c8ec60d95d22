{runs}
, c AS (
  SELECT service_id, scenario, batch_size, avg(avg_ms) AS lat FROM runs WHERE scenario IS NOT NULL GROUP BY 1, 2, 3
)
SELECT o.service_id, o.scenario, o.batch_size, b.lat AS base_ms, o.lat AS other_ms, o.lat - b.lat AS delta_ms,
       CASE WHEN b.lat = 0 THEN NULL ELSE 100.0 * (o.lat - b.lat) / b.lat END AS delta_pct,
       CASE WHEN o.lat - b.lat > 0 THEN 'worse' ELSE 'better' END AS verdict
FROM c o JOIN c b ON o.service_id = b.service_id AND o.batch_size = b.batch_size AND b.scenario = 'baseline'
WHERE o.scenario IN ('medium_pressure', 'high_pressure')
