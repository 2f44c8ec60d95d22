WITH r AS (SELECT DISTINCT ON (record_id) * FROM inference_log),
st AS (
  SELECT session_id, arg_min(m, (logged_at, record_id)) AS model_id
  FROM (SELECT *, TRY_CAST(TRY_CAST(metadata AS JSON) ->> 'model_id' AS BIGINT) AS m FROM r WHERE log_type = 'SESSION_START')
  WHERE m IS NOT NULL GROUP BY 1
), e AS (
  SELECT model_id, model_output.breach_probability AS p, coalesce(ground_truth.latency_ms > ground_truth.sla_threshold_ms, false) AS y
  FROM r JOIN st USING (session_id)
  WHERE log_type = 'INFERENCE_EVENT' AND model_output.breach_probability IS NOT NULL
    AND NOT (lower(CAST(model_output.breach_probability AS VARCHAR)) IN ('nan', '-nan'))
), t AS (
  SELECT model_id, t, coalesce(count(*) FILTER (WHERE y AND p >= t) / nullif(count(*) FILTER (WHERE y), 0), 0) AS recall,
         coalesce(count(*) FILTER (WHERE y AND p >= t) / nullif(count(*) FILTER (WHERE p >= t), 0), 0) AS precision
  FROM e JOIN (SELECT model_id, threshold AS t FROM breach_models UNION SELECT DISTINCT model_id, unnest([0.3, 0.5, 0.7]) FROM e) USING (model_id)
  GROUP BY ALL
), best AS (
  SELECT * FROM t WHERE t IN (0.3, 0.5, 0.7)
  QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY recall DESC, precision DESC, t) = 1
)
SELECT e.model_id, count(*) AS events, count(*) FILTER (WHERE y) AS breaches, any_value(m.threshold) AS current_threshold,
       any_value(now.recall) AS current_recall, any_value(now.precision) AS current_precision, any_value(best.t) AS chosen_threshold,
       any_value(best.recall) AS chosen_recall, any_value(best.precision) AS chosen_precision
FROM e LEFT JOIN breach_models m USING (model_id) LEFT JOIN t now ON now.model_id = e.model_id AND now.t = m.threshold
JOIN best ON best.model_id = e.model_id
GROUP BY e.model_id
