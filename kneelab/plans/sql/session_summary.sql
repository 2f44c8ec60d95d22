{log},
c AS (
  SELECT session_id, count(*) AS n_events,
         count(*) FILTER (WHERE level = 'CRITICAL') AS n_critical, count(*) FILTER (WHERE level = 'ALERT') AS n_alert,
         count(*) FILTER (WHERE level = 'WARNING') AS n_warning, count(*) FILTER (WHERE level = 'INFO') AS n_info,
         count(*) FILTER (WHERE outcome = 'TP') AS tp, count(*) FILTER (WHERE outcome = 'FP') AS fp,
         count(*) FILTER (WHERE outcome = 'FN') AS fn, count(*) FILTER (WHERE outcome = 'TN') AS tn,
         max(logged_at) FILTER (WHERE level = 'CRITICAL') AS last_critical_at
  FROM out WHERE breach_probability IS NOT NULL GROUP BY session_id
),
r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
         CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0.0 END AS fpr
  FROM c
)
SELECT session_id, n_events, n_critical, n_alert, n_warning, n_info, tp, fp, fn, tn, precision, recall, fpr,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       CASE WHEN fp = 0 AND fn = 0 THEN 'HEALTHY' ELSE 'DEGRADED' END AS health, last_critical_at
FROM r
