{runs}
{cost}
, sc AS (
  SELECT service_id, batch_size,
         1 - CASE WHEN max(lat) OVER w = min(lat) OVER w THEN 0 ELSE (lat - min(lat) OVER w) / (max(lat) OVER w - min(lat) OVER w) END AS s_lat,
         1 - CASE WHEN max(total) OVER w = min(total) OVER w THEN 0 ELSE (total - min(total) OVER w) / (max(total) OVER w - min(total) OVER w) END AS s_cost,
         1 - CASE WHEN max(rate) OVER w = min(rate) OVER w THEN 0 ELSE (rate - min(rate) OVER w) / (max(rate) OVER w - min(rate) OVER w) END AS s_br
  FROM cost WINDOW w AS (PARTITION BY service_id)
), l AS (
  SELECT service_id, 'latency_first' AS scenario, 0 AS ord, batch_size, 0.6 * s_lat + 0.2 * s_cost + 0.2 * s_br AS score FROM sc
  UNION ALL SELECT service_id, 'cost_first', 1, batch_size, 0.2 * s_lat + 0.6 * s_cost + 0.2 * s_br FROM sc
  UNION ALL SELECT service_id, 'safety_first', 2, batch_size, 0.2 * s_lat + 0.2 * s_cost + 0.6 * s_br FROM sc
), win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY service_id, scenario ORDER BY score DESC, batch_size) AS rn FROM l)
  WHERE rn = 1
), votes AS (
  SELECT service_id, batch_size, count(*) AS votes, min(ord) AS first_ord FROM win GROUP BY 1, 2
), pick AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY votes DESC, first_ord) AS rn FROM votes)
  WHERE rn = 1
)
SELECT p.service_id, p.batch_size AS recommended_batch, CAST(p.votes AS INTEGER) AS votes,
       (SELECT batch_size FROM win w WHERE w.service_id = p.service_id AND scenario = 'latency_first') AS latency_first,
       (SELECT batch_size FROM win w WHERE w.service_id = p.service_id AND scenario = 'cost_first') AS cost_first,
       (SELECT batch_size FROM win w WHERE w.service_id = p.service_id AND scenario = 'safety_first') AS safety_first,
       coalesce((SELECT min(abs(c.batch_size - p.batch_size)) FROM cost c WHERE c.service_id = p.service_id AND c.rate > 0), 999) AS safety_margin,
       ((SELECT max(total) FROM cost c WHERE c.service_id = p.service_id)
        - (SELECT total FROM cost c WHERE c.service_id = p.service_id AND c.batch_size = p.batch_size))
       * (SELECT daily_requests FROM services s WHERE s.service_id = p.service_id) AS daily_savings_usd,
       365 * ((SELECT max(total) FROM cost c WHERE c.service_id = p.service_id)
        - (SELECT total FROM cost c WHERE c.service_id = p.service_id AND c.batch_size = p.batch_size))
       * (SELECT daily_requests FROM services s WHERE s.service_id = p.service_id) AS annual_savings_usd
FROM pick p
