-- Shared prefix: distinct telemetry events scored with their service's set B model, labelled and levelled.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM telemetry_stream),
m AS (
  SELECT service_id, coefficients AS c, scaler_mean AS mu,
         list_transform(scaler_sd, lambda s: CASE WHEN s = 0 THEN 1.0 ELSE s END) AS sd, intercept, peak_throughput AS pk,
         threshold
  FROM breach_models WHERE feature_set = 'B'
),
f AS (
  SELECT ev.*, m.c, m.mu, m.sd, m.intercept, m.threshold,
         CAST(ev.batch_size AS DOUBLE) AS x1,
         CASE WHEN ev.cpu_pct = 0 OR (lower(CAST(ev.cpu_pct AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ev.cpu_pct END AS x2,
         ev.throughput AS x3, ev.cv_latency AS x4,
         greatest(1.0 - ev.throughput / m.pk, 0.0) AS x5,
         (2.0 * ev.batch_size * 512 * 512) / ((2.0 * 512 * ev.batch_size + 512 * 512) * 4) AS x6
  FROM ev LEFT JOIN m USING (service_id)
),
sc AS (
  SELECT *, 1.0 / (1.0 + exp(-(intercept + c[1] * (x1 - mu[1]) / sd[1] + c[2] * (x2 - mu[2]) / sd[2]
                                + c[3] * (x3 - mu[3]) / sd[3] + c[4] * (x4 - mu[4]) / sd[4]
                                + c[5] * (x5 - mu[5]) / sd[5] + c[6] * (x6 - mu[6]) / sd[6]))) AS p
  FROM f
),
lab AS (SELECT *, p >= threshold AS alert, latency_ms > 20.0 AS actual FROM sc),
scored AS (
  SELECT *,
         CASE WHEN alert IS NULL THEN NULL WHEN alert AND actual THEN 'TP' WHEN alert AND NOT actual THEN 'FP'
              WHEN NOT alert AND actual THEN 'FN' ELSE 'TN' END AS outcome,
         CASE WHEN actual THEN 'CRITICAL' WHEN alert THEN 'ALERT' WHEN p >= 0.4 THEN 'WARNING' ELSE 'INFO' END AS level
  FROM lab
)
