{runs}
{cost}
, sc AS (
  SELECT service_id, batch_size,
         1 - CASE WHEN max(lat) OVER w = min(lat) OVER w THEN 0 ELSE (lat - min(lat) OVER w) / (max(lat) OVER w - min(lat) OVER w) END AS s_lat,
         1 - CASE WHEN max(total) OVER w = min(total) OVER w THEN 0 ELSE (total - min(total) OVER w) / (max(total) OVER w - min(total) OVER w) END AS s_cost,
         1 - CASE WHEN max(rate) OVER w = min(rate) OVER w THEN 0 ELSE (rate - min(rate) OVER w) / (max(rate) OVER w - min(rate) OVER w) END AS s_br
  FROM cost WINDOW w AS (PARTITION BY service_id)
), l AS (
  SELECT service_id, 'latency_first' AS scenario, batch_size, 0.6 * s_lat + 0.2 * s_cost + 0.2 * s_br AS score FROM sc
  UNION ALL SELECT service_id, 'cost_first', batch_size, 0.2 * s_lat + 0.6 * s_cost + 0.2 * s_br FROM sc
  UNION ALL SELECT service_id, 'safety_first', batch_size, 0.2 * s_lat + 0.2 * s_cost + 0.6 * s_br FROM sc
)
SELECT service_id, scenario, batch_size, score,
       row_number() OVER (PARTITION BY service_id, scenario ORDER BY score DESC, batch_size) = 1 AS winner
FROM l
