{live},
e AS (
  SELECT *, coalesce(latency_ms > 20 AND NOT (lower(CAST(latency_ms AS VARCHAR)) IN ('nan', '-nan')), false) AS breach FROM scored
), n AS (
  SELECT *, row_number() OVER w - sum(CASE WHEN breach THEN 1 ELSE 0 END) OVER w AS calm,
         row_number() OVER w = count(*) OVER (PARTITION BY service_id) AS newest
  FROM e WINDOW w AS (PARTITION BY service_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING)
)
SELECT arg_min(event_id, (event_time, event_id)) AS first_event_id, service_id, min(event_time) AS started_at,
       max(event_time) AS ended_at, count(*) AS events, max(latency_ms) AS peak_latency_ms,
       min(event_time) FILTER (WHERE alert) AS first_alert_at, coalesce(bool_or(alert), false) AS detected, bool_or(newest) AS ongoing
FROM n WHERE breach GROUP BY service_id, calm
