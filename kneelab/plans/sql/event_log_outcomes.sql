{log}
SELECT record_id, session_id, run_index, logged_at, batch_size, cpu, throughput, cv_latency, rho, ai,
       breach_probability, threshold_used, latency_ms, sla_threshold_ms, alert, actual, outcome
FROM out
