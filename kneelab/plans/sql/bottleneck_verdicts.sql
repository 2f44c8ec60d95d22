{runs}
{verdicts}
SELECT service_id, batch_size, lat AS avg_latency_ms, tp AS throughput, cpu AS cpu_usage, cv AS cv_latency,
       breach_pct AS sla_breach_pct, growth AS latency_growth, collapse AS tput_collapse_pct, n_alarms,
       bottleneck_type, severity, confidence, NULL AS recommendation
FROM vv
