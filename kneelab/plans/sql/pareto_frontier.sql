{runs}
{cost}
SELECT a.service_id, a.batch_size, a.lat AS avg_latency_ms, a.total AS total_cost_usd,
       NOT EXISTS (SELECT 1 FROM cost b WHERE b.service_id = a.service_id AND b.lat <= a.lat AND b.total <= a.total
                   AND (b.lat < a.lat OR b.total < a.total)) AS on_frontier
FROM cost a
