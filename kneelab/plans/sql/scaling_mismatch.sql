{runs}
{curve}
{roof}
, g AS (
  SELECT service_id, max(ai) FILTER (WHERE batch_size = 192) AS ai_lo, max(ai) FILTER (WHERE batch_size = 512) AS ai_hi,
         max(gflops) FILTER (WHERE batch_size = 192) AS g_lo, max(gflops) FILTER (WHERE batch_size = 512) AS g_hi,
         count(*) FILTER (WHERE batch_size = 192) AS has_lo, count(*) FILTER (WHERE batch_size = 512) AS has_hi
  FROM roof GROUP BY service_id
)
SELECT service_id, ai_hi / ai_lo AS ai_growth, g_hi / nullif(g_lo, 0) AS perf_growth, g_hi <= 1.1 * g_lo AS mismatch
FROM g WHERE has_lo > 0 AND has_hi > 0
