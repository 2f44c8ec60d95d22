-- Valid distinct requests scored with the service's set B model: z-scaled features, logistic probability, level.
WITH r AS (SELECT DISTINCT * FROM score_requests),
ok AS (
  SELECT * FROM r
  WHERE batch_size BETWEEN 1 AND 1024
    AND cpu_usage IS NOT NULL AND NOT (lower(CAST(cpu_usage AS VARCHAR)) IN ('nan', '-nan')) AND cpu_usage BETWEEN 0 AND 100
    AND throughput IS NOT NULL AND NOT (lower(CAST(throughput AS VARCHAR)) IN ('nan', '-nan')) AND throughput >= 0
    AND cv_latency IS NOT NULL AND NOT (lower(CAST(cv_latency AS VARCHAR)) IN ('nan', '-nan')) AND cv_latency >= 0
),
f AS (
  SELECT ok.request_id, ok.service_id, m.model_id, m.coefficients, m.intercept, m.scaler_mean, m.scaler_sd,
         m.threshold,
         greatest(1.0 - ok.throughput / m.peak_throughput, 0.0) AS rho,
         2.0 * ok.batch_size * 512 * 512 / ((2.0 * ok.batch_size * 512 + 512 * 512) * 4) AS ai,
         [CAST(ok.batch_size AS DOUBLE), ok.cpu_usage, ok.throughput, ok.cv_latency] AS base
  FROM ok JOIN breach_models m ON m.service_id = ok.service_id AND m.feature_set = 'B'
),
s AS (
  SELECT request_id, service_id, model_id, rho, ai, threshold,
         1.0 / (1.0 + exp(-(intercept + list_sum(list_transform(range(1, 7), lambda i:
           coefficients[i] * (list_concat(base, [rho, ai])[i] - scaler_mean[i])
           / CASE WHEN scaler_sd[i] = 0 THEN 1.0 ELSE scaler_sd[i] END))))) AS p
  FROM f
)
SELECT request_id, service_id, model_id, rho, ai, p AS breach_probability,
       CASE WHEN p >= threshold THEN 'ALERT' WHEN p >= 0.4 THEN 'WARNING' ELSE 'INFO' END AS level
FROM s
