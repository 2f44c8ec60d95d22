{runs}
{curve}
, live AS (
  SELECT service_id, batch_size, count(*) AS n, avg(latency_ms) AS ms
  FROM (SELECT DISTINCT ON (event_id) * FROM telemetry_stream)
  WHERE latency_ms IS NOT NULL AND NOT (lower(CAST(latency_ms AS VARCHAR)) IN ('nan', '-nan')) GROUP BY 1, 2
)
SELECT service_id, batch_size, coalesce(runs, 0) AS test_runs, coalesce(n, 0) AS live_events, lat AS test_latency_ms, ms AS live_latency_ms,
       100 * (ms - lat) / nullif(lat, 0) AS gap_pct, coalesce(lat <= 20 AND ms > 20, false) AS misjudged
FROM curve FULL JOIN live USING (service_id, batch_size)
