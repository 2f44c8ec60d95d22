{live},
c AS (
  SELECT service_id, CAST(event_time AS DATE) AS day,
         count(*) FILTER (WHERE outcome = 'TP') AS tp, count(*) FILTER (WHERE outcome = 'FP') AS fp,
         count(*) FILTER (WHERE outcome = 'FN') AS fn, count(*) FILTER (WHERE outcome = 'TN') AS tn
  FROM scored WHERE outcome IS NOT NULL GROUP BY ALL
)
SELECT service_id, day, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0.0 END AS fpr,
       CASE WHEN fp = 0 AND fn = 0 THEN 'HEALTHY' ELSE 'DEGRADED' END AS health
FROM c
