{runs}
{verdicts}
{cost}
{summary}
SELECT service_id,
       CAST(row_number() OVER (PARTITION BY service_id ORDER BY sla_breach_pct DESC, avg_latency_ms DESC, batch_size)
            AS INTEGER) AS pos,
       batch_size, sla_breach_pct, avg_latency_ms, bottleneck_type
FROM summary WHERE sla_breach_pct > 0
