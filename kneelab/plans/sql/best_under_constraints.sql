{runs}
{cost}
, g AS (
  SELECT service_id, 'lowest_latency' AS goal, batch_size, lat AS value, lat AS k FROM cost WHERE rate = 0
  UNION ALL SELECT service_id, 'lowest_cost', batch_size, total, total FROM cost WHERE 100.0 * rate <= 5
  UNION ALL SELECT service_id, 'highest_throughput', batch_size, tp, -tp FROM cost WHERE rate = 0 AND tp IS NOT NULL
)
SELECT service_id, goal, rank, batch_size, value FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY service_id, goal ORDER BY k, batch_size) AS INTEGER) AS rank FROM g)
WHERE rank <= 2
