-- Shared prefix: distinct live events with a measured latency and whether they breach.
WITH timed AS (
  SELECT *, latency_ms > 20 AS breach
  FROM (SELECT DISTINCT ON (event_id) * FROM telemetry_stream)
  WHERE latency_ms IS NOT NULL AND NOT (lower(CAST(latency_ms AS VARCHAR)) IN ('nan', '-nan'))
)
