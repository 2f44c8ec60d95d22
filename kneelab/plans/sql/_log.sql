-- Shared prefix: distinct scored inference events of the event log with alert, actual, outcome and level.
WITH ev AS (
  SELECT DISTINCT ON (record_id) record_id, session_id, run_index, logged_at, batch_size,
         features.cpu AS cpu, features.throughput AS throughput, features.cv_latency AS cv_latency,
         features.rho AS rho, features.AI AS ai,
         model_output.breach_probability AS breach_probability, model_output.threshold_used AS threshold_used,
         ground_truth.latency_ms AS latency_ms, ground_truth.sla_threshold_ms AS sla_threshold_ms
  FROM inference_log WHERE log_type = 'INFERENCE_EVENT'
),
lab AS (
  SELECT *, breach_probability >= threshold_used AS alert, latency_ms > sla_threshold_ms AS actual FROM ev
),
out AS (
  SELECT *,
         CASE WHEN alert IS NULL THEN NULL WHEN alert AND actual THEN 'TP' WHEN alert THEN 'FP'
              WHEN NOT alert AND actual THEN 'FN' ELSE 'TN' END AS outcome,
         CASE WHEN actual THEN 'CRITICAL' WHEN alert THEN 'ALERT' WHEN breach_probability >= 0.4 THEN 'WARNING'
              ELSE 'INFO' END AS level
  FROM lab
)
