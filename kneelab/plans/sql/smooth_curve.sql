{runs}
{curve}
SELECT service_id, batch_size,
       CASE WHEN count(lat) OVER w = 3 THEN avg(lat) OVER w END AS latency_smooth,
       CASE WHEN count(cpu) OVER w = 3 THEN avg(cpu) OVER w END AS cpu_smooth
FROM curve WINDOW w AS (PARTITION BY service_id ORDER BY batch_size ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
