WITH r AS (SELECT DISTINCT ON (record_id) * FROM inference_log),
st AS (
  SELECT session_id, logged_at AS started, m AS model_id, TRY_CAST(TRY_CAST(metadata AS JSON) ->> 'noise_level' AS DOUBLE) AS noise_level
  FROM (SELECT *, TRY_CAST(TRY_CAST(metadata AS JSON) ->> 'model_id' AS BIGINT) AS m FROM r WHERE log_type = 'SESSION_START')
  WHERE m IS NOT NULL QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY logged_at, record_id) = 1
)
SELECT record_id, session_id, st.model_id, noise_level, epoch_us(logged_at - started) / 1e6 AS since_start_s,
       model_output.threshold_used AS threshold_used, threshold AS stored_threshold,
       coalesce(model_output.threshold_used != threshold, false) AS off_threshold
FROM r JOIN st USING (session_id) LEFT JOIN breach_models USING (model_id)
WHERE log_type = 'INFERENCE_EVENT'
