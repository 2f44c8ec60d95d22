SELECT run_id, batch_size,
       CASE WHEN batch_size <= 96 THEN 'Safe' WHEN batch_size <= 128 THEN 'Warning' ELSE 'Danger' END AS band,
       CASE WHEN batch_size <= 64 THEN 'Small' WHEN batch_size <= 192 THEN 'Medium' ELSE 'Large' END AS size_group
FROM load_runs
