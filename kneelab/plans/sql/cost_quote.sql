{runs}
{cost}
{requests}
SELECT near.request_id, near.service_id, near.matched_batch, cost.compute AS compute_usd, cost.pen AS penalty_usd,
       cost.total AS total_usd, cost.total * 1e6 AS total_micro_usd, cost.total * cost.daily_requests AS daily_usd,
       cost.total * cost.daily_requests * 365.0 AS annual_usd,
       CASE WHEN 100.0 * cost.rate > 0 THEN 'AVOID' ELSE 'SAFE' END AS verdict
FROM near JOIN cost ON cost.service_id = near.service_id AND cost.batch_size = near.matched_batch
