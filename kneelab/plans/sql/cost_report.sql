{runs}
{cost}
SELECT service_id, batch_size, lat AS avg_latency_ms, 100.0 * rate AS sla_breach_pct, call_cost AS cost_per_call_usd,
       compute AS compute_per_request_usd, pen AS penalty_per_request_usd, total AS total_cost_per_request_usd,
       eff AS cost_efficiency_score
FROM cost
