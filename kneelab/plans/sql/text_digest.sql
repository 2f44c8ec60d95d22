{runs}
SELECT service_id, count(*) AS n_points, count(*) FILTER (WHERE breach_rate_pct > 0) AS n_breaching, NULL AS lines
FROM (SELECT service_id, batch_size, 100.0 * avg(CASE WHEN p95_ms > 20 THEN 1.0 ELSE 0.0 END) AS breach_rate_pct
      FROM runs GROUP BY 1, 2)
GROUP BY service_id
