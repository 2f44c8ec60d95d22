{runs}
{cost}
SELECT service_id, pos, batch_size, cost_micro_usd FROM (
  SELECT service_id, batch_size, coalesce(total, 0) * 1e6 AS cost_micro_usd,
         CAST(row_number() OVER (PARTITION BY service_id ORDER BY coalesce(total, 0) DESC, batch_size) AS INTEGER) AS pos
  FROM cost) WHERE pos <= 3
