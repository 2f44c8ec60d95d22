WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, service_id, event_time,
         coalesce(latency_ms > 20 AND NOT (lower(CAST(latency_ms AS VARCHAR)) IN ('nan', '-nan')), false) AS breach
  FROM telemetry_stream
), c AS (
  SELECT event_id, service_id, event_time, count(*) OVER h1 AS events_1h, count(*) FILTER (WHERE breach) OVER h1 AS breaches_1h,
         count(*) OVER h6 AS events_6h, count(*) FILTER (WHERE breach) OVER h6 AS breaches_6h
  FROM e
  WINDOW h1 AS (PARTITION BY service_id ORDER BY event_time RANGE BETWEEN INTERVAL 3599999999 MICROSECONDS PRECEDING AND CURRENT ROW),
         h6 AS (PARTITION BY service_id ORDER BY event_time RANGE BETWEEN INTERVAL 21599999999 MICROSECONDS PRECEDING AND CURRENT ROW)
), b AS (
  SELECT c.*, breaches_1h / events_1h / nullif(error_budget, 0) AS burn_1h, breaches_6h / events_6h / nullif(error_budget, 0) AS burn_6h
  FROM c LEFT JOIN services USING (service_id)
)
SELECT *, coalesce(burn_1h > 1 AND burn_6h > 1, false) AS alert FROM b
