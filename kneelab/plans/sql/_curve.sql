, curve AS (
  SELECT service_id, batch_size, count(*) AS runs, avg(avg_ms) AS lat, avg(p95_ms) AS p95, avg(p99_ms) AS p99,
         avg(tp) AS tp, avg(cpu_raw) AS cpu, avg(mem) AS mem, avg(cv) AS cv,
         100.0 * avg(CASE WHEN p95_ms > 20 THEN 1.0 ELSE 0.0 END) AS breach_pct
  FROM runs GROUP BY service_id, batch_size
)
