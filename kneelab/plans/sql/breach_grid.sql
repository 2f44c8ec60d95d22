{runs}
SELECT service_id,
       CAST(row_number() OVER (PARTITION BY service_id, batch_size ORDER BY wall_clock_time, run_id) AS INTEGER) AS run_number,
       batch_size, CASE WHEN p95_ms > 20 THEN 'BREACH' ELSE 'OK' END AS label, p95_ms
FROM runs
