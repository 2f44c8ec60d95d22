-- Shared prefix: achieved GFLOP/s, intensity, bandwidth at the lowest intensity, ridge point.
, rf AS (
  SELECT *, 2 * batch_size * 512 * 512 AS flops,
         (2.0 * batch_size * 512 * 512) / ((2 * batch_size * 512 + 512 * 512) * 4) AS ai,
         ((2 * batch_size * 512 + 512 * 512) * 4) / 1048576.0 AS working_set_mib
  FROM curve
), rg AS (SELECT *, CAST(flops AS DOUBLE) / (lat / 1000.0) / 1e9 AS gflops FROM rf),
rb AS (
  SELECT *, first_value(gflops / ai) OVER (PARTITION BY service_id ORDER BY ai, batch_size
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS bandwidth,
         max(gflops) OVER (PARTITION BY service_id) AS peak_gflops
  FROM rg
), roof AS (
  SELECT *, peak_gflops / nullif(bandwidth, 0) AS ridge FROM rb
)
