{timed},
r AS (
  SELECT host, build, wall_clock_time AS t,
         wall_clock_time - lag(wall_clock_time) OVER (PARTITION BY host, build ORDER BY wall_clock_time) > INTERVAL 30 MINUTES AS apart
  FROM load_runs
), g AS (
  SELECT *, sum(CASE WHEN apart THEN 1 ELSE 0 END) OVER (PARTITION BY host, build ORDER BY t) AS test FROM r
), tests AS (
  SELECT host, min(t) AS t0, max(t) AS t1 FROM g GROUP BY host, build, test
), e AS (
  SELECT *, EXISTS (SELECT 1 FROM tests x WHERE x.host = timed.host AND event_time BETWEEN t0 AND t1) AS tested FROM timed
), a AS (
  SELECT service_id, batch_size, count(*) FILTER (WHERE tested) AS tested_events, count(*) FILTER (WHERE NOT tested) AS quiet_events,
         avg(latency_ms) FILTER (WHERE tested) AS tested_latency_ms, avg(latency_ms) FILTER (WHERE NOT tested) AS quiet_latency_ms,
         100 * avg(CAST(breach AS INT)) FILTER (WHERE tested) AS tested_breach_pct,
         100 * avg(CAST(breach AS INT)) FILTER (WHERE NOT tested) AS quiet_breach_pct
  FROM e GROUP BY ALL
)
SELECT *, 100 * (tested_latency_ms - quiet_latency_ms) / nullif(quiet_latency_ms, 0) AS slowdown_pct FROM a
