{log},
c AS (
  SELECT session_id, count(*) FILTER (WHERE outcome = 'TP') AS tp, count(*) FILTER (WHERE outcome = 'FP') AS fp,
         count(*) FILTER (WHERE outcome = 'FN') AS fn, count(*) FILTER (WHERE outcome = 'TN') AS tn
  FROM out WHERE breach_probability IS NOT NULL GROUP BY session_id
),
q AS (
  SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
         CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0.0 END AS fpr
  FROM c
),
starts AS (
  SELECT DISTINCT ON (record_id) session_id,
         TRY_CAST(json_extract(TRY_CAST(metadata AS JSON), '$.service_id') AS BIGINT) AS service_id,
         TRY_CAST(json_extract(TRY_CAST(metadata AS JSON), '$.noise_level') AS DOUBLE) AS noise_level
  FROM inference_log WHERE log_type = 'SESSION_START'
),
meta AS (
  SELECT session_id, arg_min(service_id, service_id) AS service_id, arg_min(noise_level, service_id) AS noise_level
  FROM starts WHERE service_id IS NOT NULL AND noise_level IS NOT NULL GROUP BY session_id
),
s AS (SELECT * FROM q JOIN meta USING (session_id)),
o AS (SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY noise_level, session_id) AS k FROM s)
SELECT service_id, count(*) AS n_sessions,
       arg_min(session_id, k) FILTER (WHERE fp > 0) AS first_fp_session,
       arg_min(session_id, k) FILTER (WHERE fn > 0) AS first_fn_session,
       max(fpr) AS max_fpr, min(recall) AS min_recall,
       CASE WHEN var_pop(noise_level) > 0 THEN regr_slope(fpr, noise_level) END AS fpr_trend,
       CASE WHEN sum(fp + fn) = 0 THEN 'HIGHLY ROBUST' WHEN max(fpr) < 0.05 THEN 'ROBUST' ELSE 'FRAGILE' END AS verdict
FROM o GROUP BY service_id
