{timed},
g AS (
  SELECT service_id, host, batch_size, CAST(hour AS INT) AS hour, count(*) AS events, count(*) FILTER (WHERE breach) AS breaches
  FROM (SELECT *, hour(event_time) AS hour FROM timed)
  GROUP BY GROUPING SETS ((service_id), (service_id, host), (service_id, batch_size), (service_id, hour), (service_id, host, batch_size),
                          (service_id, host, hour), (service_id, batch_size, hour), (service_id, host, batch_size, hour))
), w AS (SELECT service_id, 100 * avg(CAST(breach AS INT)) AS pct FROM timed GROUP BY 1)
SELECT g.*, 100 * breaches / events AS breach_pct, 100 * breaches / events / nullif(pct, 0) AS lift FROM g JOIN w USING (service_id)
