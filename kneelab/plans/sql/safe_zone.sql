{runs}
{verdicts}
{cost}
{summary}
SELECT service_id, CAST(row_number() OVER (PARTITION BY service_id ORDER BY efficiency DESC, batch_size) AS INTEGER)
         AS pos,
       batch_size, avg_latency_ms, efficiency
FROM summary WHERE sla_breach_pct = 0 AND avg_latency_ms < 15
