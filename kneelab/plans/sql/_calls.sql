WITH calls AS (
  SELECT DISTINCT * FROM call_samples WHERE latency_s IS NOT NULL AND NOT (lower(CAST(latency_s AS VARCHAR)) IN ('nan', '-nan'))
)
