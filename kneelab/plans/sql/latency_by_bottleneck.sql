{runs}
{verdicts}
{cost}
{summary}
SELECT service_id, bottleneck_type, count(*) AS points, avg(avg_latency_ms) AS mean_latency_ms,
       avg(sla_breach_pct) AS mean_breach_pct
FROM summary GROUP BY service_id, bottleneck_type
