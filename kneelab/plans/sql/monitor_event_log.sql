{live},
e AS (
  SELECT service_id, CAST(event_time AS DATE) AS day, event_id, level,
         row_number() OVER (PARTITION BY service_id, CAST(event_time AS DATE) ORDER BY event_time, event_id) - 1
           AS run_index
  FROM scored WHERE p IS NOT NULL
),
s AS (SELECT service_id, day, count(*) AS n FROM e GROUP BY ALL)
SELECT service_id, day, 'INFERENCE_EVENT' AS log_type, run_index, event_id, level, CAST(NULL AS BIGINT) AS total_events
FROM e
UNION ALL
SELECT service_id, day, 'SESSION_START', NULL, NULL, NULL, NULL FROM s
UNION ALL
SELECT service_id, day, 'SESSION_END', NULL, NULL, NULL, n FROM s
