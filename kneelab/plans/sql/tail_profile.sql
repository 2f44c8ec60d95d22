{runs}
{curve}
, t AS (
  SELECT service_id, batch_size, 0.85 * lat AS p50_ms, 1.15 * lat AS p90_ms, p99 AS p99_ms, p99 - 0.85 * lat AS spread_ms,
         round_even(0.85 * lat / p99, 3) AS consistency, p99 / (0.85 * lat) AS tail_ratio
  FROM curve
)
SELECT *, CASE WHEN consistency >= 0.7 THEN 'Good' WHEN consistency >= 0.5 THEN 'Moderate' ELSE 'Poor' END AS consistency_band,
       CASE WHEN tail_ratio > 3 THEN 'Severe' WHEN tail_ratio > 2 THEN 'Elevated' ELSE 'Normal' END AS tail_band,
       coalesce(row_number() OVER (PARTITION BY service_id ORDER BY spread_ms DESC NULLS LAST, batch_size) = 1
                AND spread_ms IS NOT NULL, false) AS widest,
       coalesce(row_number() OVER (PARTITION BY service_id ORDER BY consistency DESC NULLS LAST, batch_size) = 1
                AND consistency IS NOT NULL, false) AS most_consistent
FROM t
