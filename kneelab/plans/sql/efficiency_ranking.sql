{runs}
{verdicts}
{cost}
{summary}
SELECT * FROM (
  SELECT service_id, CAST(row_number() OVER (PARTITION BY service_id ORDER BY efficiency DESC, batch_size) AS INTEGER)
           AS pos,
         batch_size, efficiency, avg_latency_ms, mean_rho
  FROM summary)
WHERE pos <= 5
