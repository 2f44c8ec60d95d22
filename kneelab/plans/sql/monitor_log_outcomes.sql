{live}
SELECT event_id, service_id, 'svc-' || service_id || '-' || strftime(event_time, '%Y-%m-%d') AS session_id,
       row_number() OVER (PARTITION BY service_id, CAST(event_time AS DATE) ORDER BY event_time, event_id) - 1
         AS run_index,
       event_time AS logged_at, p AS breach_probability, threshold AS threshold_used, latency_ms,
       20.0 AS sla_threshold_ms, alert, actual, outcome
FROM scored WHERE p IS NOT NULL
