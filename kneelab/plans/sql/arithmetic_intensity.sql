SELECT batch_size, 2 * batch_size * 512 * 512 AS flops, (2 * batch_size * 512 + 512 * 512) * 4 AS bytes,
       (2.0 * batch_size * 512 * 512) / ((2 * batch_size * 512 + 512 * 512) * 4) AS ai,
       ((2 * batch_size * 512 + 512 * 512) * 4) / 1048576.0 AS working_set_mib
FROM (SELECT DISTINCT batch_size FROM load_runs)
