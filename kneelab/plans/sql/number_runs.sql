SELECT run_id, service_id, batch_size,
       CAST(row_number() OVER (PARTITION BY service_id, batch_size ORDER BY wall_clock_time, run_id) AS INTEGER) AS run_number
FROM load_runs
